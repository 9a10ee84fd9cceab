-- The key gate's figures for the three expense dimensions.
WITH counts AS (
    SELECT 'dim_expenses' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys, count(id) AS ids
    FROM dim_expenses
    UNION ALL SELECT 'dim_cost_centers', count(*), count(DISTINCT id), count(id) FROM dim_cost_centers
    UNION ALL
    SELECT 'dim_cost_centers_relationship', count(*), count(DISTINCT id), count(id) FROM dim_cost_centers_relationship
)
SELECT * EXCLUDE (ids), row_count - ids AS null_keys, row_count = distinct_keys AS passed
FROM counts
