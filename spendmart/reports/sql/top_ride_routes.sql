WITH routes AS (
    SELECT
        base_origem,
        origem_latitude AS pickup_latitude,
        origem_longitude AS pickup_longitude,
        destino_efetivo_latitude AS dropoff_latitude,
        destino_efetivo_longitude AS dropoff_longitude,
        count(*) AS rides,
        sum(valor_corrida)::DECIMAL(26, 2) AS total_cost,
        count(DISTINCT agency) AS agencies
    FROM distinct_rides
    GROUP BY ALL
)
SELECT
    base_origem,
    (row_number() OVER (
        PARTITION BY base_origem
        ORDER BY rides DESC, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
    ))::INT AS route_rank,
    * EXCLUDE (base_origem)
FROM routes
WHERE COLUMNS('itude$') IS NOT NULL
QUALIFY route_rank <= 10
