WITH months AS (
    SELECT cost_center, reference_year, reference_month, sum(va_custo)::DECIMAL(26, 2) AS total_expense
    FROM placed_expense_lines
    WHERE va_custo > 0 AND reference_month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT
    this.*,
    list(past.total_expense ORDER BY past.total_expense)[(count(*) + 1) // 2] AS usual_expense,
    count(*)::INT AS history_months
FROM months AS this
JOIN months AS past
    ON past.cost_center = this.cost_center
    AND (this.reference_year::BIGINT - past.reference_year) * 12 + this.reference_month - past.reference_month
        BETWEEN 1 AND 12
GROUP BY 1, 2, 3, 4
HAVING history_months >= 3 AND this.total_expense > 1.5 * usual_expense
