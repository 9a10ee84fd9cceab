WITH paths AS (
    SELECT COLUMNS('_level_'), count(*) AS line_count, min(period) AS first_period, max(period) AS last_period
    FROM placed_expense_lines
    WHERE cost_center IS NOT NULL
    GROUP BY ALL
)
SELECT
    COLUMNS('_level_'),
    count(*) OVER (PARTITION BY fourth_level_cost_center) AS path_count,
    line_count,
    first_period,
    last_period
FROM paths
QUALIFY path_count > 1
