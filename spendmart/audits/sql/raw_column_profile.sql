WITH cells AS (
    SELECT 'raw_rides' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_rides) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_expenses', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_expenses) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'raw_rides' AS table_name, column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE raw_rides)
    UNION ALL SELECT 'raw_expenses', column_name, column_type = 'VARCHAR' FROM (DESCRIBE raw_expenses)
)
SELECT
    table_name,
    column_name,
    count(frequency) AS row_count,
    count(frequency) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    ifnull(max(frequency), 0) AS top_count,
    if(is_text, count(*) FILTER (regexp_full_match(value, '[ \t\r\n]*')), NULL) AS blank_count,
    if(is_text, max(strlen(value)), NULL) AS max_bytes
FROM declared
LEFT JOIN (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM cells)
    USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
