WITH fact AS (FROM fact_daily_rides),
series AS (
    SELECT date, ifnull(rides_count, 0) AS rides, ifnull(total_rides_cost, 0) AS cost
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM fact)
    LEFT JOIN fact USING (date)
)
SELECT
    *,
    (sum(rides) OVER last_week)::BIGINT AS rides_7d,
    (sum(cost) OVER last_week)::DECIMAL(26, 2) AS cost_7d,
    (sum(cost) OVER (PARTITION BY date_trunc('month', date) ORDER BY date))::DECIMAL(26, 2) AS cost_month_to_date,
    rides - lag(rides, 7) OVER (ORDER BY date) AS rides_week_change
FROM series
WINDOW last_week AS (ORDER BY date ROWS 6 PRECEDING)
