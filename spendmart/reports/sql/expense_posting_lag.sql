SELECT
    reference_year,
    reference_month,
    (an_emissao::BIGINT - reference_year) * 12 + me_emissao - reference_month AS lag_months,
    count(*) AS line_count,
    sum(va_custo)::DECIMAL(26, 2) AS amount,
    (sum(sum(va_custo)) OVER (same_month ORDER BY lag_months))::DECIMAL(26, 2) AS cumulative_amount,
    cumulative_amount::DOUBLE / sum(sum(va_custo)) OVER same_month AS posted_share
FROM placed_expense_lines
WHERE va_custo > 0 AND an_emissao IS NOT NULL AND reference_month BETWEEN 1 AND 12 AND me_emissao BETWEEN 1 AND 12
GROUP BY 1, 2, 3
WINDOW same_month AS (PARTITION BY reference_year, reference_month)
