-- The key of every row of the first extract's dimensions and loan facts.
WITH labels AS (
    SELECT loan_status AS loanstatus, address_state AS location, purpose, term, verification_status AS verification
    FROM rebuilt_base_1
)
SELECT DISTINCT 'dim_' || subject AS table_name, subject || '_sk' AS column_name, md5(label) AS key_value
FROM (UNPIVOT labels ON COLUMNS(*) INTO NAME subject VALUE label)
UNION ALL SELECT 'dim_customer', 'customer_sk', customer_sk FROM rebuilt_customers_1
UNION ALL SELECT 'dim_creditgrade', 'creditgrade_sk', creditgrade_sk FROM rebuilt_grades_1
UNION ALL SELECT 'fact_loan', 'loan_id', loan_id FROM rebuilt_facts_1
