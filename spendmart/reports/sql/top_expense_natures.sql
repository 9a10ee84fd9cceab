WITH spellings AS (
    SELECT
        co_siorg_n04 AS organisation,
        an_referencia AS reference_year,
        co_natureza_despesa_deta AS nature,
        no_natureza_despesa_deta AS name,
        count(no_natureza_despesa_deta) AS uses,
        sum(va_custo) AS amount
    FROM raw_expenses
    WHERE va_custo > 0 AND nature IS NOT NULL
    GROUP BY ALL
)
SELECT
    organisation,
    reference_year,
    (row_number() OVER (same_year ORDER BY sum(amount) DESC, nature))::INT AS nature_rank,
    nature,
    first(name ORDER BY uses DESC, name) AS nature_name,
    sum(amount)::DECIMAL(26, 2) AS total_expense,
    sum(amount)::DOUBLE / sum(sum(amount)) OVER same_year AS share
FROM spellings
GROUP BY organisation, reference_year, nature
WINDOW same_year AS (PARTITION BY organisation, reference_year)
QUALIFY nature_rank <= 5
