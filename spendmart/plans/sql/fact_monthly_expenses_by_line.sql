SELECT
    reference_year,
    reference_month,
    path.* EXCLUDE (id),
    sum(va_custo)::DECIMAL(26, 2) AS total_expense
FROM (SELECT DISTINCT * FROM placed_expense_lines WHERE va_custo > 0) AS line
LEFT JOIN dim_cost_centers_relationship AS path ON path.fourth_level_cost_center = line.cost_center
GROUP BY ALL
