WITH distances AS (
    SELECT started_at::DATE AS day, (sum(distance) FILTER (cost IS NOT NULL) * 100)::HUGEINT AS decametres
    FROM dim_rides AS ride
    LEFT JOIN dim_requests AS request ON request.id = ride.request_id
    GROUP BY day
)
SELECT fact.* REPLACE (
    ((total_rides_cost * 100)::HUGEINT * 10000 // decametres * 0.0001)::DECIMAL(22, 4) AS average_cost_per_kilometer
)
FROM fact_daily_rides AS fact
JOIN distances ON day IS NOT DISTINCT FROM date
