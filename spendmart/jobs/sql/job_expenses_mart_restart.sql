WITH old_lines AS (FROM raw_expenses WHERE an_referencia < 2022),
old_run AS (WITH raw_expenses AS (FROM old_lines) FROM published_expense_tables),
new_run AS (FROM published_expense_tables),
mart AS (
    SELECT unnest(['dim_cost_centers', 'dim_cost_centers_relationship', 'dim_expenses', 'fact_monthly_expenses'])
        AS table_name
)
SELECT
    table_name,
    old_run.row_count AS rows_while_stopped,
    ifnull(new_run.row_count, old_run.row_count) AS rows_after_restart,
    if(new_run.row_count IS NULL, old_run.total, new_run.total)::DECIMAL(26, 2) AS total_after_restart
FROM mart
LEFT JOIN old_run USING (table_name)
LEFT JOIN new_run USING (table_name)
