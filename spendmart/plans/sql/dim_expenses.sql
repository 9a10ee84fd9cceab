SELECT DISTINCT ON (id)
    sha256(
        co_situacao_icc || co_natureza_despesa_deta || me_referencia || an_referencia || co_natureza_despesa_deta
    ) AS id,
    reference_year,
    reference_month,
    cost_center,
    no_esfera_orcamentaria AS expense_category,
    no_natureza_despesa_deta AS expense_detail,
    va_custo AS expense_value
FROM placed_expense_lines
WHERE va_custo > 0
ORDER BY ALL NULLS LAST
