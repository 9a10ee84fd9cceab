WITH judged AS (
    SELECT
        base_origem,
        date_trunc('month', data_abertura)::DATE AS month,
        data_despacho < data_abertura
            OR data_local_embarque < greatest(data_abertura, data_despacho)
            OR data_inicio < greatest(data_abertura, data_despacho, data_local_embarque)
            OR data_final < greatest(data_abertura, data_despacho, data_local_embarque, data_inicio) AS backwards,
        km_total > 0 AND (data_inicio IS NULL OR data_final IS NULL) AS no_times,
        km_total < 0 OR valor_corrida < 0 AS negative,
        valor_corrida > 0 AND ifnull(km_total, 0) <= 0 AS not_driven
    FROM raw_rides
)
SELECT
    base_origem,
    month,
    count(*) AS row_count,
    count(*) FILTER (backwards) AS out_of_order,
    count(*) FILTER (no_times) AS untimed,
    count(*) FILTER (negative) AS negative_amount,
    count(*) FILTER (not_driven) AS cost_without_distance,
    count(*) FILTER (backwards OR no_times OR negative OR not_driven) AS any_violation
FROM judged
GROUP BY ALL
