WITH raw_rows AS (
    SELECT 'sqlserver' AS source_system, * EXCLUDE (last_updated, is_deleted) FROM sqlsrv_loans_1
    UNION ALL BY NAME
    SELECT 'api' AS source_system, * EXCLUDE (is_deleted) FROM api_loans_1
),
raw_values AS (
    UNPIVOT raw_rows
    ON COLUMNS('.*_date|last_updated|annual_income|dti|installment|int_rate|loan_amount|total_.*')
    INTO NAME column_name VALUE raw_value
)
SELECT source_system, id::VARCHAR AS loan_id, column_name, raw_value,
    if(contains(column_name, 'date'), 'bad_date', 'bad_number') AS reason
FROM raw_values
WHERE CASE
    WHEN reason = 'bad_number'
        THEN regexp_full_match(replace(raw_value, ',', ''), ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
        AND isfinite(try_cast(replace(raw_value, ',', '') AS DOUBLE))
    WHEN source_system = 'api'
        THEN regexp_full_match(raw_value, ' *\d\d?-\d\d?-\d{4} *')
        AND year(try_strptime(trim(raw_value), '%d-%m-%Y')) > 0
    WHEN column_name = 'issue_date'
        THEN regexp_full_match(raw_value, '(?s)\d{4}.\d\d.\d\d.*')
        AND year(try_strptime(raw_value[6:7] || '.' || raw_value[9:10] || '.' || raw_value[1:4], '%d.%m.%Y')) > 0
    ELSE regexp_full_match(raw_value, ' *\d\d?/\d\d?/\d{4} *')
        AND year(try_strptime(trim(raw_value), '%m/%d/%Y')) > 0
END IS NOT TRUE
