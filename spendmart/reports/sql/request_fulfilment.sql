WITH asked AS (
    SELECT
        id,
        trim(requested_by, ' ') AS agency,
        nullif(trim(reason, ' '), '') AS reason,
        approved_at IS NOT NULL AS is_approved,
        (SELECT count(*) FROM dim_rides AS ride WHERE ride.request_id = request.id) AS rides
    FROM dim_requests AS request
    WHERE id IS NOT NULL
)
SELECT
    agency,
    reason,
    count(DISTINCT id) AS requests,
    count(DISTINCT id) FILTER (is_approved) AS approved,
    count(DISTINCT id) FILTER (rides > 0) AS fulfilled,
    count(DISTINCT id) FILTER (rides > 1) AS multi_ride,
    fulfilled - count(DISTINCT id) FILTER (rides > 0 AND is_approved) AS ridden_unapproved,
    fulfilled / requests AS fulfilment_rate
FROM asked
GROUP BY agency, reason
