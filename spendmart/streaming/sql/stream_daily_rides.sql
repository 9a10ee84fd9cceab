SELECT
    base_origem,
    data_inicio::DATE AS date,
    count(*) AS rides,
    sum(valor_corrida)::DECIMAL(26, 2) AS total_cost,
    sum(km_total)::DECIMAL(26, 2) AS total_distance,
    (sum(date_diff('minute', data_inicio, data_final)) // count(data_final))::BIGINT AS average_ride_duration
FROM distinct_rides
WHERE data_inicio IS NOT NULL
GROUP BY ALL
