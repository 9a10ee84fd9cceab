-- One row per raw expense line and present level, numbered from the top.
WITH levels AS (
    SELECT
        line,
        period,
        unnest([1, 2, 3, 4]) AS level,
        unnest([co_siorg_n04, co_siorg_n05, co_siorg_n06, co_siorg_n07]) AS code,
        unnest([ds_siorg_n04, ds_siorg_n05, ds_siorg_n06, ds_siorg_n07]) AS name
    FROM (SELECT *, row_number() OVER () AS line FROM placed_expense_lines)
)
SELECT *, lag(code) OVER (PARTITION BY line ORDER BY level) AS parent
FROM levels
WHERE code <> '-9'
