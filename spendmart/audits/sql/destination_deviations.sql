SELECT
    ride.id AS ride_id,
    request_id,
    started_at,
    distance,
    cost,
    min(2 * 6371 * asin(least(1, sqrt(
        sin(radians(dropoff_latitude - requested_dropoff_latitude) / 2) ** 2
        + cos(radians(dropoff_latitude)) * cos(radians(requested_dropoff_latitude))
            * sin(radians(dropoff_longitude - requested_dropoff_longitude) / 2) ** 2
    )))) AS deviation_km
FROM dim_rides AS ride
JOIN dim_requests AS request ON request.id = ride.request_id
WHERE abs(dropoff_latitude) <= 90 AND abs(requested_dropoff_latitude) <= 90
    AND abs(dropoff_longitude) <= 180 AND abs(requested_dropoff_longitude) <= 180
GROUP BY ALL
HAVING deviation_km > 3
