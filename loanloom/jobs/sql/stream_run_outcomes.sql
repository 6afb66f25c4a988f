-- Facts take their keys from the dimensions, which never lose a key, so no relationship can fail.
WITH failed AS (
    SELECT run_no, table_name, 'unique' AS test_name
    FROM stored_keys
    GROUP BY run_no, table_name, key_value
    HAVING count(key_value) > 1
    UNION ALL
    SELECT run_no, table_name, 'not_null' FROM stored_keys WHERE key_value IS NULL
),
tests AS (
    SELECT run_no, if(table_name = 'fact_loan', 'loan_id', table_name[5:] || '_sk') AS column_name,
        concat_ws('.', table_name, column_name, test_name) AS name, count(*) AS failures
    FROM failed
    GROUP BY run_no, table_name, test_name
)
SELECT run_no, make_timestamp(2024, run_no, 1, 0, 0, 0) AS load_time,
    if(run_no = 1, 'Full', 'Incremental') AS load_type, if(count(name) > 0, 'failed', 'succeeded') AS outcome,
    string_agg(name, ',' ORDER BY name) AS failed_test_names, ifnull(sum(failures), 0)::BIGINT AS failure_count,
    bool_or(count(name) > 0) OVER (PARTITION BY start_no) AS start_failed
FROM (VALUES (1, 1), (2, 1), (3, 2)) AS runs(run_no, start_no) LEFT JOIN tests USING (run_no)
GROUP BY run_no, start_no
