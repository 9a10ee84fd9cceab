-- The size and total of each table that a rebuild of the expense mart publishes; no rows if a gate fails.
SELECT *
FROM (
    SELECT 'dim_expenses' AS table_name, count(*) AS row_count, sum(expense_value) AS total FROM dim_expenses
    UNION ALL SELECT 'dim_cost_centers', count(*), NULL FROM dim_cost_centers
    UNION ALL SELECT 'dim_cost_centers_relationship', count(*), NULL FROM dim_cost_centers_relationship
    UNION ALL SELECT 'fact_monthly_expenses', count(*), sum(total_expense) FROM fact_monthly_expenses
)
WHERE (SELECT bool_and(passed) FROM expense_key_checks) AND EXISTS (FROM raw_expenses)
