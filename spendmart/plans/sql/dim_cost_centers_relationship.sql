SELECT DISTINCT
    sha256(
        first_level_cost_center || second_level_cost_center || third_level_cost_center || fourth_level_cost_center
    ) AS id,
    COLUMNS('_level_')
FROM placed_expense_lines
