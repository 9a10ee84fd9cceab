SELECT
    sha256(ifnull(ts::VARCHAR, '')) AS id,
    ts,
    ts::DATE AS date,
    month(ts)::INT AS month,
    year(ts)::INT AS year,
    dayofweek(ts)::INT AS day_of_week,
    ifnull(isodow(ts) >= 6, false) AS is_weekend
FROM (
    SELECT DISTINCT unnest([data_abertura, data_despacho, data_local_embarque, data_inicio, data_final]) AS ts
    FROM raw_rides
)
