SELECT
    reference_year,
    reference_month,
    COLUMNS('_level_'),
    count(*) AS line_count,
    sum(greatest(va_custo, 0))::DECIMAL(26, 2) AS charges,
    sum(least(va_custo, 0))::DECIMAL(26, 2) AS reversals,
    ifnull(sum(va_custo), 0)::DECIMAL(26, 2) AS net_expense
FROM placed_expense_lines
GROUP BY ALL
