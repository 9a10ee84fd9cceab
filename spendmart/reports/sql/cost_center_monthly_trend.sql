WITH months AS (
    SELECT
        cost_center,
        reference_year,
        reference_month,
        reference_year::BIGINT * 12 + reference_month AS index,
        ifnull(sum(va_custo), 0)::DECIMAL(26, 2) AS net_expense
    FROM placed_expense_lines
    WHERE reference_month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT
    this.* EXCLUDE (index),
    max(other.net_expense) FILTER (other.index = this.index - 1) AS previous_month,
    max(other.net_expense) FILTER (other.index = this.index - 12) AS previous_year,
    (sum(other.net_expense) FILTER (other.reference_year = this.reference_year))::DECIMAL(26, 2) AS year_to_date
FROM months AS this
JOIN months AS other ON other.cost_center IS NOT DISTINCT FROM this.cost_center AND other.index <= this.index
GROUP BY ALL
