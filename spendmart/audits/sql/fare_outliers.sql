WITH rides AS (SELECT *, floor(km_total) AS whole_km FROM distinct_rides WHERE valor_corrida > 0),
peers AS (
    SELECT
        base_origem,
        whole_km,
        list(valor_corrida ORDER BY valor_corrida)[(count(*) + 1) // 2] AS median_cost,
        count(*) AS peer_count
    FROM rides
    GROUP BY base_origem, whole_km
)
SELECT
    base_origem,
    qru_corrida,
    data_inicio AS started_at,
    km_total AS distance,
    valor_corrida AS cost,
    median_cost,
    peer_count
FROM rides
JOIN peers USING (base_origem, whole_km)
WHERE peer_count >= 5 AND valor_corrida > 2 * median_cost
