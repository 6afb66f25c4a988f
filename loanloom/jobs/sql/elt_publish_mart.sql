SELECT run_no, table_name, row_count, count(DISTINCT key_value) AS key_count,
    if(table_name = 'fact_loan', NULL, count(*) FILTER (NOT is_current)) AS closed_rows,
    sum(total_payment) AS payment_total
FROM table_loads LEFT JOIN stored_keys USING (run_no, table_name)
WHERE table_name NOT IN ('stg_loans_union', 'fact_base')
GROUP BY run_no, table_name, row_count
