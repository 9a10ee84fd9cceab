SELECT 'raw_rides' AS table_name, true AS table_exists, count(*) AS row_count, count(*) > 0 AS passed FROM raw_rides
UNION ALL SELECT 'raw_expenses', true, count(*), count(*) > 0 FROM raw_expenses
UNION ALL VALUES ('reset_rides', true, 0, false), ('absent', false, NULL, false)
