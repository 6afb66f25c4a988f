SELECT column_name, loan_id, loan_amount, last_updated FROM fact_keys WHERE key_value IS NULL
UNION ALL
SELECT 'loan_id', loan_id, loan_amount, last_updated FROM rebuilt_facts_1 WHERE loan_id IS NULL
