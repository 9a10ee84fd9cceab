WITH taxi AS (
    SELECT
        year(date)::INT AS year,
        month(date)::INT AS month,
        sum(rides_count)::BIGINT AS rides,
        sum(total_rides_cost)::DECIMAL(26, 2) AS ride_cost
    FROM fact_daily_rides
    WHERE date IS NOT NULL
    GROUP BY ALL
),
expenses AS (
    SELECT
        reference_year AS year,
        reference_month AS month,
        sum(total_expense)::DECIMAL(26, 2) AS total_expense,
        count(DISTINCT fourth_level_cost_center) AS cost_centers
    FROM fact_monthly_expenses
    GROUP BY ALL
)
SELECT *, ride_cost::DOUBLE / total_expense AS ride_cost_ratio
FROM taxi
FULL JOIN expenses USING (year, month)
