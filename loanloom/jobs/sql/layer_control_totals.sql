SELECT layer, year(issue_date)::INT AS issue_year, count(*) AS row_count, count(DISTINCT loan_id) AS loan_count,
    sum(loan_amount) AS amount_total, sum(total_payment) AS payment_total
FROM (
    SELECT 'staging' AS layer, * FROM staged_1
    UNION ALL BY NAME SELECT 'deleted' AS layer, * FROM staged_1 WHERE is_deleted
    UNION ALL BY NAME SELECT 'fact_base' AS layer, * FROM rebuilt_base_1
    UNION ALL BY NAME SELECT 'fact_loan' AS layer, * FROM rebuilt_facts_1
)
GROUP BY ALL
