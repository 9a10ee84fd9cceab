WITH sightings AS (
    SELECT NULL::DATE AS delivered_on, stored AS ride FROM raw_rides AS stored
    UNION
    SELECT delivered_on, struct_pack(*COLUMNS(* EXCLUDE (delivered_on))) FROM ride_updates
),
states AS (
    SELECT
        ride.base_origem AS base_origem,
        ride.qru_corrida AS qru_corrida,
        delivered_on,
        list_sort(list(ride)) AS rides,
        sum(ride.valor_corrida)::DECIMAL(26, 2) AS total_cost
    FROM sightings
    WHERE ride.qru_corrida IS NOT NULL
    GROUP BY 1, 2, 3
),
openings AS (
    FROM states
    QUALIFY rides IS DISTINCT FROM lag(rides) OVER (
        PARTITION BY base_origem, qru_corrida ORDER BY delivered_on NULLS FIRST
    )
)
SELECT
    base_origem,
    qru_corrida,
    (row_number() OVER by_date)::INT AS version,
    delivered_on AS valid_from,
    lead(delivered_on) OVER by_date AS valid_to,
    len(rides) AS row_count,
    total_cost
FROM openings
WINDOW by_date AS (PARTITION BY base_origem, qru_corrida ORDER BY delivered_on NULLS FIRST)
