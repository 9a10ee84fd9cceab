WITH merged AS (FROM upsert_rides),
requests AS (WITH raw_rides AS (FROM merged) FROM dim_requests)
SELECT
    id,
    count(*) AS versions,
    concat_ws(
        ',',
        if(count(DISTINCT [requested_by]) > 1, 'requested_by', NULL),
        if(count(DISTINCT [requested_at]) > 1, 'requested_at', NULL),
        if(count(DISTINCT [approved_at]) > 1, 'approved_at', NULL),
        if(count(DISTINCT [reason]) > 1, 'reason', NULL),
        if(count(DISTINCT [requested_dropoff_latitude]) > 1, 'requested_dropoff_latitude', NULL),
        if(count(DISTINCT [requested_dropoff_longitude]) > 1, 'requested_dropoff_longitude', NULL),
        if(count(DISTINCT [commentary]) > 1, 'commentary', NULL)
    ) AS differing_columns
FROM requests
GROUP BY id
HAVING versions > 1 OR id IS NULL
