WITH lines AS (
    SELECT list_filter(
        list_zip(
            [co_siorg_n04, co_siorg_n05, co_siorg_n06, co_siorg_n07],
            [ds_siorg_n04, ds_siorg_n05, ds_siorg_n06, ds_siorg_n07]
        ),
        lambda unit: unit[1] <> '-9'
    ) AS units
    FROM raw_expenses
)
SELECT
    ifnull(units[-1][1], '') AS id,
    min(ifnull(list_filter(units, lambda unit: unit[2] IS NOT NULL)[-1][2], '')) AS name
FROM lines
GROUP BY id
