WITH offered AS (
    SELECT
        date_trunc('month', data_inicio)::DATE AS month,
        count(*) AS all_rows,
        count(*) FILTER (km_total > 0) AS driven_rows,
        ifnull(sum(valor_corrida), 0) AS all_cost,
        ifnull(sum(valor_corrida) FILTER (km_total > 0), 0) AS driven_cost
    FROM raw_rides
    GROUP BY ALL
),
kept AS (
    SELECT date_trunc('month', started_at)::DATE AS month, count(*) AS rides, sum(cost) AS cost
    FROM dim_rides
    GROUP BY ALL
)
SELECT
    offered.month,
    all_rows AS raw_rows,
    all_rows - driven_rows AS no_distance_rows,
    driven_rows - ifnull(rides, 0) AS merged_rows,
    ifnull(rides, 0) AS kept_rows,
    all_cost::DECIMAL(26, 2) AS raw_cost,
    (all_cost - driven_cost)::DECIMAL(26, 2) AS no_distance_cost,
    (driven_cost - ifnull(cost, 0))::DECIMAL(26, 2) AS merged_cost,
    ifnull(cost, 0)::DECIMAL(26, 2) AS kept_cost
FROM offered
LEFT JOIN kept ON kept.month IS NOT DISTINCT FROM offered.month
