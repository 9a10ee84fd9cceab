WITH paths AS (FROM dim_cost_centers_relationship),
children AS (
    SELECT 'dim_rides' AS child_table, 'request_id' AS child_column, list(request_id) AS ids FROM dim_rides
    UNION ALL SELECT 'dim_expenses', 'cost_center', list(cost_center) FROM dim_expenses
    UNION ALL
    SELECT 'dim_cost_centers_relationship', *
    FROM (SELECT list(COLUMNS('_level_')) FROM paths) UNPIVOT INCLUDE NULLS (ids FOR level IN (COLUMNS(*)))
),
parents AS (
    SELECT true AS is_request, id FROM dim_requests
    UNION SELECT false, id FROM dim_cost_centers
)
SELECT
    child_table,
    child_column,
    count(child.position) AS row_count,
    count(child.position) - count(child.id) AS null_rows,
    count(child.id) FILTER (parents.id IS NULL) AS orphan_rows,
    count(DISTINCT child.id) FILTER (parents.id IS NULL) AS orphan_values
FROM children
LEFT JOIN unnest(ids) WITH ORDINALITY AS child (id, position) ON true
LEFT JOIN parents ON parents.id = child.id AND is_request = (child_column = 'request_id')
GROUP BY ALL
