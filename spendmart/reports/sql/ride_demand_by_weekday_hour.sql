SELECT
    year,
    day_of_week,
    hour(ts)::INT AS hour,
    is_weekend,
    count(*) AS rides,
    count(DISTINCT date) AS active_days,
    sum(cost)::DECIMAL(26, 2) AS total_cost,
    avg(date_diff('minute', started_at, ended_at)) FILTER (ended_at >= started_at) AS average_minutes
FROM dim_rides AS ride
JOIN dim_dates AS start ON start.ts = ride.started_at
GROUP BY ALL
