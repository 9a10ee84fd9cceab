WITH opened AS (
    SELECT DISTINCT trim(upper(nome_orgao), ' ') AS agency, data_abertura AS moment
    FROM raw_rides
    WHERE agency <> '' AND moment IS NOT NULL
),
marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY agency ORDER BY moment) + INTERVAL 10 MINUTE AS opens
    FROM opened
)
SELECT agency, min(moment) AS first_request_at, max(moment) AS last_request_at, count(*) AS requests
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY agency ORDER BY moment) AS burst FROM marked)
GROUP BY agency, burst
HAVING requests > 1
