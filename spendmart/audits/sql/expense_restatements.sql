WITH loaded AS (
    SELECT '-infinity'::DATE AS delivered_on, * FROM raw_expenses UNION ALL SELECT * FROM expense_updates
),
lines AS (
    SELECT an_referencia, me_referencia, va_custo, delivered_on AS added_on, (
        SELECT ifnull(min(later.delivered_on), 'infinity'::DATE)
        FROM expense_updates AS later
        WHERE later.delivered_on > loaded.delivered_on
            AND later.co_situacao_icc = loaded.co_situacao_icc
            AND later.co_natureza_despesa_deta = loaded.co_natureza_despesa_deta
            AND later.me_referencia = loaded.me_referencia
            AND later.an_referencia = loaded.an_referencia
    ) AS removed_on
    FROM loaded
)
SELECT
    day AS delivered_on,
    an_referencia AS reference_year,
    me_referencia AS reference_month,
    count(*) FILTER (added_on = day) AS rows_added,
    count(*) FILTER (removed_on = day) AS rows_removed,
    ifnull(sum(va_custo) FILTER (added_on < day AND removed_on >= day), 0)::DECIMAL(26, 2) AS total_before,
    ifnull(sum(va_custo) FILTER (added_on <= day AND removed_on > day), 0)::DECIMAL(26, 2) AS total_after
FROM (SELECT DISTINCT delivered_on AS day, an_referencia, me_referencia FROM expense_updates)
JOIN lines USING (an_referencia, me_referencia)
GROUP BY ALL
