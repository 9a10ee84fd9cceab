WITH subtotals AS (
    SELECT reference_year, reference_month, depth, levels[:depth] AS path, sum(total_expense) AS total
    FROM (SELECT *, [*COLUMNS('_level_')] AS levels, unnest([0, 1, 2, 3, 4]) AS depth FROM fact_monthly_expenses)
    GROUP BY ALL
)
SELECT
    unit.reference_year,
    unit.reference_month,
    unit.depth,
    unit.path[1] AS first_level_cost_center,
    unit.path[2] AS second_level_cost_center,
    unit.path[3] AS third_level_cost_center,
    unit.path[4] AS fourth_level_cost_center,
    centre.name,
    unit.total::DECIMAL(26, 2) AS total_expense,
    unit.total::DOUBLE / parent.total AS parent_share
FROM subtotals AS unit
LEFT JOIN dim_cost_centers AS centre ON centre.id = unit.path[-1]
LEFT JOIN subtotals AS parent
    ON parent.reference_year = unit.reference_year
    AND parent.reference_month = unit.reference_month
    AND parent.depth = unit.depth - 1
    AND parent.path IS NOT DISTINCT FROM unit.path[:unit.depth - 1]
