SELECT * FROM fact_monthly_expenses WHERE (SELECT bool_and(passed) FROM expense_key_checks)
