WITH rides AS (
    SELECT
        agency,
        valor_corrida,
        date_trunc('month', data_final) AS opens,
        if(ateste_setorial_data IS NULL, NULL, greatest(opens, date_trunc('month', ateste_setorial_data))) AS closes
    FROM distinct_rides
    WHERE data_final IS NOT NULL
),
months AS (
    SELECT agency, unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 MONTH))::DATE AS month
    FROM rides
    GROUP BY agency
)
SELECT
    months.agency,
    month,
    count(*) FILTER (opens = month) AS opened,
    count(*) FILTER (closes = month) AS closed,
    count(*) FILTER (ifnull(closes > month, true)) AS open_rides,
    ifnull(sum(valor_corrida) FILTER (ifnull(closes > month, true)), 0)::DECIMAL(26, 2) AS open_cost
FROM months
JOIN rides ON rides.agency IS NOT DISTINCT FROM months.agency AND opens <= month
GROUP BY ALL
