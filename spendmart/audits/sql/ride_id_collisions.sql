SELECT
    qru_corrida,
    destino_efetivo_longitude AS dropoff_longitude,
    count(DISTINCT base_origem) AS base_count,
    min(base_origem) AS first_base,
    max(base_origem) AS last_base,
    count(*) AS row_count,
    sum(valor_corrida)::DECIMAL(26, 2) AS total_cost
FROM distinct_rides
WHERE qru_corrida IS NOT NULL
GROUP BY ALL
HAVING base_count > 1
