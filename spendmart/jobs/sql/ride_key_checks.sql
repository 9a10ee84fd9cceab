-- The key gate's figures for the three ride dimensions.
WITH counts AS (
    SELECT 'dim_requests' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys, count(id) AS ids
    FROM dim_requests
    UNION ALL SELECT 'dim_rides', count(*), count(DISTINCT id), count(id) FROM dim_rides
    UNION ALL SELECT 'dim_dates', count(*), count(DISTINCT id), count(id) FROM dim_dates
)
SELECT * EXCLUDE (ids), row_count - ids AS null_keys, row_count = distinct_keys AS passed
FROM counts
