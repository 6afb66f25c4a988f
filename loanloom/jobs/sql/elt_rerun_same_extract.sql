WITH moved(table_name, written, removed) AS (
    SELECT 'dim_customer', 1, 0 FROM rerun_customers
    UNION ALL SELECT 'dim_customer', 0, 1 FROM stored_customers_2 SEMI JOIN rerun_customers USING (customer_sk)
    UNION ALL SELECT 'dim_creditgrade', 1, 0 FROM rerun_grades
    UNION ALL SELECT 'dim_creditgrade', 0, 1 FROM stored_grades_2 SEMI JOIN rerun_grades USING (creditgrade_sk)
)
SELECT table_name, row_count AS rows_before, ifnull(sum(written), 0)::BIGINT AS rows_written,
    row_count + ifnull(sum(written - removed), 0)::BIGINT AS rows_after
FROM table_loads LEFT JOIN moved USING (table_name)
WHERE run_no = 2
GROUP BY table_name, row_count
