WITH waited AS (
    SELECT
        trim(upper(nome_orgao), ' ') AS agency,
        date_trunc('month', data_abertura)::DATE AS month,
        count(*) AS requests,
        list_sort(list(date_diff('minute', data_abertura, data_despacho))) AS waits
    FROM (SELECT DISTINCT nome_orgao, data_abertura, data_despacho FROM raw_rides)
    WHERE nome_orgao IS NOT NULL AND data_despacho >= data_abertura
    GROUP BY 1, 2
)
SELECT
    agency,
    month,
    requests,
    waits[(requests * 50 + 99) // 100] AS p50_minutes,
    waits[(requests * 90 + 99) // 100] AS p90_minutes,
    waits[(requests * 99 + 99) // 100] AS p99_minutes,
    waits[-1] AS max_minutes
FROM waited
