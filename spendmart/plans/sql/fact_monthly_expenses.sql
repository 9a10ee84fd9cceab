SELECT reference_year, reference_month, COLUMNS('_level_'), sum(expense_value)::DECIMAL(26, 2) AS total_expense
FROM dim_expenses AS expense
LEFT JOIN dim_cost_centers_relationship AS path ON path.fourth_level_cost_center = expense.cost_center
GROUP BY ALL
