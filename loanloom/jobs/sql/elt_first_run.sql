WITH contents AS (
    SELECT table_name, key_value FROM primary_keys
    UNION ALL SELECT 'stg_loans_union', loan_id FROM staged_1
    UNION ALL SELECT 'fact_base', loan_id FROM rebuilt_base_1
),
counts AS (
    SELECT table_name, count(DISTINCT key_value) AS keys,
        (count(key_value) > keys)::INT + (count(*) > count(key_value))::INT AS broken_rules
    FROM contents
    GROUP BY table_name
)
SELECT table_name, load_type, row_count, ifnull(keys, 0) AS key_count,
    if(table_name IN ('stg_loans_union', 'fact_base'), 0, ifnull(broken_rules, 0))::BIGINT AS failed_tests
FROM table_loads LEFT JOIN counts USING (table_name)
WHERE run_no = 1
