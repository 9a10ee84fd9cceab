WITH rides AS (
    SELECT DISTINCT base_origem, qru_corrida, data_inicio, data_final
    FROM raw_rides
    WHERE km_total > 0 AND data_inicio < data_final
),
starts AS (
    SELECT base_origem, data_inicio, (
        SELECT count(*)
        FROM rides AS other
        WHERE other.base_origem = rides.base_origem
            AND other.data_inicio <= rides.data_inicio
            AND other.data_final > rides.data_inicio
    ) AS under_way
    FROM rides
)
SELECT
    base_origem,
    data_inicio::DATE AS date,
    count(*) AS rides_started,
    max(under_way) AS peak_rides,
    first(data_inicio ORDER BY under_way DESC, data_inicio) AS peak_at
FROM starts
GROUP BY ALL
