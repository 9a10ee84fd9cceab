SELECT * EXCLUDE (delivered_on)
FROM (SELECT '-infinity'::DATE AS delivered_on, * FROM raw_rides UNION ALL SELECT * FROM ride_updates)
QUALIFY qru_corrida IS NULL OR delivered_on = max(delivered_on) OVER (PARTITION BY base_origem, qru_corrida)
