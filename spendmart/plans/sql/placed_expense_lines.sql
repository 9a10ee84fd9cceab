-- Every raw expense line with its month, its filled path and its cost centre.
SELECT
    *,
    an_referencia AS reference_year,
    me_referencia AS reference_month,
    an_referencia::BIGINT * 100 + me_referencia AS period,
    co_siorg_n04 AS first_level_cost_center,
    ifnull(nullif(co_siorg_n05, '-9'), first_level_cost_center) AS second_level_cost_center,
    ifnull(nullif(co_siorg_n06, '-9'), second_level_cost_center) AS third_level_cost_center,
    ifnull(nullif(co_siorg_n07, '-9'), third_level_cost_center) AS fourth_level_cost_center,
    fourth_level_cost_center AS cost_center
FROM raw_expenses
