SELECT
    ride.*,
    request.* EXCLUDE (id),
    date_diff('minute', started_at, ended_at) AS ride_minutes,
    date_diff('minute', requested_at, approved_at) AS approval_minutes
FROM dim_rides AS ride
LEFT JOIN (SELECT DISTINCT ON (id) * FROM dim_requests ORDER BY ALL NULLS LAST) AS request
    ON request.id = ride.request_id
