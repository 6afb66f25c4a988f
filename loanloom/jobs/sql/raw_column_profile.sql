WITH feeds AS (
    SELECT 'sqlserver' AS source_system, COLUMNS(*)::VARCHAR FROM sqlsrv_loans_3
    UNION ALL SELECT 'api', COLUMNS(*)::VARCHAR FROM api_loans_3
),
layout AS (
    SELECT 'sqlserver' AS source_system, column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE sqlsrv_loans_3)
    UNION ALL SELECT 'api', column_name, column_type = 'VARCHAR' FROM (DESCRIBE api_loans_3)
),
cells AS (
    SELECT *, count(value) OVER (PARTITION BY source_system, column_name, value) AS copies
    FROM feeds UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_system))))
)
SELECT source_system, column_name,
    count(copies) AS row_count, count(copies) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    if(is_text, count(*) FILTER (regexp_full_match(value, ' *')), NULL) AS blank_count,
    if(is_text, max(length(value)), NULL)::INT AS max_length,
    if(is_text, first(value ORDER BY copies DESC, value), NULL) AS top_value,
    if(is_text, nullif(max(copies), 0), NULL) AS top_count
FROM layout LEFT JOIN cells USING (source_system, column_name)
GROUP BY source_system, column_name, is_text
