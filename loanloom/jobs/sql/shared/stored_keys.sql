-- The key of every row that the eight tables of the star schema hold after each of the three runs.
FROM (
    SELECT 1, 'fact_loan', loan_id, NULL::BOOLEAN, total_payment FROM stored_facts_1
    UNION ALL SELECT 2, 'fact_loan', loan_id, NULL, total_payment FROM stored_facts_2
    UNION ALL SELECT 3, 'fact_loan', loan_id, NULL, total_payment FROM stored_facts_3
    UNION ALL SELECT 1, 'dim_customer', customer_sk, is_current, NULL FROM stored_customers_1
    UNION ALL SELECT 2, 'dim_customer', customer_sk, is_current, NULL FROM stored_customers_2
    UNION ALL SELECT 3, 'dim_customer', customer_sk, is_current, NULL FROM stored_customers_3
    UNION ALL SELECT 1, 'dim_creditgrade', creditgrade_sk, is_current, NULL FROM stored_grades_1
    UNION ALL SELECT 2, 'dim_creditgrade', creditgrade_sk, is_current, NULL FROM stored_grades_2
    UNION ALL SELECT 3, 'dim_creditgrade', creditgrade_sk, is_current, NULL FROM stored_grades_3
    UNION ALL SELECT unnest(range(load_no, 4))::INT, table_name, md5(label), true, NULL FROM stored_labels
) AS keys(run_no, table_name, key_value, is_current, total_payment)
