WITH merged_rides AS (FROM upsert_rides), merged_expenses AS (FROM upsert_expenses)
SELECT 'stored' AS state, * FROM (FROM ride_key_checks UNION ALL FROM expense_key_checks)
UNION ALL
SELECT 'updated', *
FROM (
    WITH raw_rides AS (FROM merged_rides), raw_expenses AS (FROM merged_expenses)
    FROM ride_key_checks UNION ALL FROM expense_key_checks
)
