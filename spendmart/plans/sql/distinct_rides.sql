-- The raw rows that covered some distance, without exact repeats.
SELECT DISTINCT *, trim(upper(nome_orgao), ' ') AS agency
FROM raw_rides
WHERE km_total > 0
