WITH summed AS (
    SELECT
        reference_year,
        reference_month,
        cost_center,
        co_natureza_despesa_deta AS nature,
        va_custo AS amount,
        (sum(va_custo) OVER (
            PARTITION BY reference_year
            ORDER BY reference_month, cost_center NULLS LAST, nature NULLS LAST, va_custo
            ROWS UNBOUNDED PRECEDING
        ))::DECIMAL(26, 2) AS running_total
    FROM placed_expense_lines
    WHERE va_custo > 0
)
SELECT
    *,
    (floor(running_total)::HUGEINT // 100000 - floor(running_total - amount)::HUGEINT // 100000)::BIGINT AS hits
FROM summed
WHERE hits > 0
