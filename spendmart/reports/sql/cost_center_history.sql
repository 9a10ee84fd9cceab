WITH states AS (
    SELECT DISTINCT ON (code, period) code, period, name, parent
    FROM unit_sightings
    WHERE name IS NOT NULL
    GROUP BY code, period, name, parent
    ORDER BY count(*) DESC, name, parent NULLS LAST
),
marked AS (
    SELECT *, [name, parent] IS DISTINCT FROM lag([name, parent]) OVER (PARTITION BY code ORDER BY period) AS opens
    FROM states
)
SELECT
    code,
    version,
    name,
    parent,
    min(period) AS first_period,
    max(period) AS last_period,
    version = max(version) OVER (PARTITION BY code) AS is_current
FROM (SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY code ORDER BY period))::INT AS version FROM marked)
GROUP BY code, version, name, parent
