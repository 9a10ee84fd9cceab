WITH lines AS (
    SELECT
        row_number() OVER () AS line,
        delivered_on,
        co_siorg_n04 AS organisation,
        (co_situacao_icc, co_natureza_despesa_deta, me_referencia, an_referencia) AS load_key,
        va_custo
    FROM (SELECT '-infinity'::DATE AS delivered_on, * FROM raw_expenses UNION ALL SELECT * FROM expense_updates)
    WHERE co_situacao_icc IS NOT NULL AND co_natureza_despesa_deta IS NOT NULL
),
removed AS (
    SELECT earlier.*, min(later.delivered_on) AS removed_on
    FROM lines AS earlier
    JOIN (SELECT DISTINCT load_key, delivered_on FROM lines) AS later
        ON later.load_key = earlier.load_key AND later.delivered_on > earlier.delivered_on
    GROUP BY ALL
)
SELECT
    removed_on AS delivered_on,
    organisation,
    count(*) AS lost_lines,
    ifnull(sum(va_custo), 0)::DECIMAL(26, 2) AS lost_amount
FROM removed
WHERE NOT EXISTS (
    FROM lines AS own
    WHERE own.load_key = removed.load_key
        AND own.delivered_on = removed.removed_on
        AND own.organisation IS NOT DISTINCT FROM removed.organisation
)
GROUP BY 1, 2
