SELECT * EXCLUDE (delivered_on)
FROM (SELECT '-infinity'::DATE AS delivered_on, * FROM raw_expenses UNION ALL SELECT * FROM expense_updates)
QUALIFY co_situacao_icc IS NULL
    OR co_natureza_despesa_deta IS NULL
    OR delivered_on = max(delivered_on) OVER (
        PARTITION BY co_situacao_icc, co_natureza_despesa_deta, me_referencia, an_referencia
    )
