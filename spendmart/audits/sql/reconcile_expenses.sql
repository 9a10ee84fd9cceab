WITH entries AS (
    SELECT reference_year, reference_month, va_custo FROM placed_expense_lines
    UNION ALL BY NAME SELECT reference_year, reference_month, expense_value FROM dim_expenses
    UNION ALL BY NAME SELECT reference_year, reference_month, total_expense FROM fact_monthly_expenses
)
SELECT
    reference_year,
    reference_month,
    ifnull(sum(va_custo), 0)::DECIMAL(26, 2) AS raw_total,
    sum(least(va_custo, 0))::DECIMAL(26, 2) AS reversal_total,
    (sum(greatest(va_custo, 0)) - ifnull(sum(expense_value), 0))::DECIMAL(26, 2) AS dropped_total,
    ifnull(sum(expense_value), 0)::DECIMAL(26, 2) AS dimension_total,
    ifnull(sum(total_expense) - sum(expense_value), 0)::DECIMAL(26, 2) AS double_counted_total,
    ifnull(sum(total_expense), 0)::DECIMAL(26, 2) AS fact_total
FROM entries
GROUP BY ALL
