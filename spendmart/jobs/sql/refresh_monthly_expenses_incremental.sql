WITH merged AS (FROM upsert_expenses),
old_fact AS (SELECT * RENAME (total_expense AS previous_total) FROM fact_monthly_expenses),
new_fact AS (WITH raw_expenses AS (FROM merged) FROM fact_monthly_expenses)
SELECT
    * EXCLUDE (total_expense, previous_total),
    max(total_expense) AS total_expense,
    max(previous_total) AS previous_total
FROM (FROM new_fact UNION ALL BY NAME FROM old_fact)
GROUP BY ALL
HAVING count(total_expense) > 0
