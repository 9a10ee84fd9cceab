WITH merged AS (FROM upsert_rides),
proposed AS (WITH raw_rides AS (FROM merged) FROM ride_key_checks),
first_run AS (SELECT *, 1 AS run FROM published_ride_tables),
second_run AS (WITH raw_rides AS (FROM merged) SELECT *, 2 AS run FROM published_ride_tables)
SELECT
    table_name,
    proposed.row_count AS candidate_rows,
    proposed.passed AS key_passed,
    ifnull(second_run.run, first_run.run) AS published_run,
    ifnull(second_run.row_count, first_run.row_count) AS published_rows
FROM (SELECT unnest(['dim_requests', 'dim_rides', 'dim_dates', 'fact_daily_rides']) AS table_name)
LEFT JOIN proposed USING (table_name)
LEFT JOIN first_run USING (table_name)
LEFT JOIN second_run USING (table_name)
