-- The size of each table that a rebuild of the ride mart publishes; no rows if a gate fails.
SELECT *
FROM (
    SELECT table_name, row_count FROM ride_key_checks
    UNION ALL SELECT 'fact_daily_rides', count(*) FROM fact_daily_rides
)
WHERE (SELECT bool_and(passed) FROM ride_key_checks) AND EXISTS (FROM raw_rides)
