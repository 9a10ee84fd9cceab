SELECT
    sha256(data_abertura::VARCHAR || nome_orgao) AS id,
    upper(nome_orgao) AS requested_by,
    data_abertura AS requested_at,
    data_despacho AS approved_at,
    upper(motivo_corrida) AS reason,
    destino_solicitado_latitude AS requested_dropoff_latitude,
    destino_solicitado_longitude AS requested_dropoff_longitude,
    conteste_info AS commentary
FROM raw_rides
GROUP BY ALL
