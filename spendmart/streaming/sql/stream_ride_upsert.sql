SELECT *
FROM (SELECT NULL::DATE AS delivered_on, * FROM raw_rides UNION ALL SELECT * FROM ride_updates)
QUALIFY qru_corrida IS NULL
    OR delivered_on IS NOT DISTINCT FROM max(delivered_on) OVER (PARTITION BY base_origem, qru_corrida)
