SELECT *
FROM raw_expenses
WHERE (an_referencia = 2021 AND me_referencia >= 11) OR (an_referencia = 2022 AND me_referencia <= 2)
