WITH spend AS (
    SELECT
        (SELECT trim(min(requested_by), ' ') FROM dim_requests AS request WHERE request.id = ride.request_id) AS agency,
        date_trunc('month', started_at)::DATE AS month,
        count(*) AS rides,
        ifnull(sum(cost), 0)::DECIMAL(26, 2) AS total_cost,
        sum(distance)::DECIMAL(26, 2) AS total_distance,
        sum(cost)::DOUBLE / sum(distance) FILTER (cost IS NOT NULL) AS cost_per_km
    FROM dim_rides AS ride
    WHERE started_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    total_cost::DOUBLE / nullif(sum(total_cost) OVER (PARTITION BY month), 0) AS cost_share,
    (rank() OVER (PARTITION BY month ORDER BY total_cost DESC))::INT AS cost_rank
FROM spend
