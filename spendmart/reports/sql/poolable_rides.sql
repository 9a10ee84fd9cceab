WITH candidates AS (
    SELECT DISTINCT base_origem, qru_corrida, agency, data_inicio, COLUMNS('(origem|efetivo)_l.*itude')
    FROM distinct_rides
),
trips AS (FROM candidates WHERE COLUMNS(*) IS NOT NULL AND agency <> ''),
counted AS (
    SELECT trip.*, count(other.agency) AS partners
    FROM trips AS trip
    LEFT JOIN trips AS other
        ON other.agency = trip.agency
        AND (other.base_origem <> trip.base_origem OR other.qru_corrida <> trip.qru_corrida)
        AND other.data_inicio BETWEEN trip.data_inicio - INTERVAL 15 MINUTE AND trip.data_inicio + INTERVAL 15 MINUTE
        AND abs(other.origem_latitude - trip.origem_latitude) <= 0.01
        AND abs(other.origem_longitude - trip.origem_longitude) <= 0.01
        AND abs(other.destino_efetivo_latitude - trip.destino_efetivo_latitude) <= 0.01
        AND abs(other.destino_efetivo_longitude - trip.destino_efetivo_longitude) <= 0.01
    GROUP BY ALL
)
SELECT
    agency,
    date_trunc('month', data_inicio)::DATE AS month,
    count(*) AS trips,
    count(*) FILTER (partners > 0) AS poolable_trips,
    sum(partners)::BIGINT AS partner_links,
    max(partners) AS max_partners
FROM counted
GROUP BY ALL
