WITH rebuilt AS (
    SELECT
        (SELECT count(*) FROM staged_3) AS stg_loans_union,
        (SELECT count(*) FROM rebuilt_customers_3) AS dim_customer,
        (SELECT count(*) FROM rebuilt_grades_3) AS dim_creditgrade,
        count(DISTINCT loan_status) AS dim_loanstatus,
        count(DISTINCT address_state) AS dim_location,
        count(DISTINCT purpose) AS dim_purpose,
        count(DISTINCT term) AS dim_term,
        count(DISTINCT verification_status) AS dim_verification,
        count(*) AS fact_base,
        (SELECT count(*) FROM rebuilt_facts_3) AS fact_loan
    FROM rebuilt_base_3
)
SELECT table_name, 'Full' AS load_type, row_count AS rows_before, rows_after,
    if(table_name LIKE 'dim%' AND rows_after > 0, TIMESTAMP '2024-03-01', NULL) AS oldest_valid_from
FROM table_loads JOIN (UNPIVOT rebuilt ON COLUMNS(*) INTO NAME table_name VALUE rows_after) USING (table_name)
WHERE run_no = 2
