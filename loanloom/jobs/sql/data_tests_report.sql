WITH subjects AS (
    SELECT unnest(['customer', 'creditgrade', 'loanstatus', 'location', 'purpose', 'term', 'verification']) AS subject
),
tested AS (
    SELECT 'dim_' || subject AS table_name, subject || '_sk' AS column_name FROM subjects
    UNION ALL SELECT 'fact_loan', 'loan_id'
),
tests AS (
    SELECT *, unnest(['unique', 'not_null']) AS test_name FROM tested
    UNION ALL SELECT 'fact_loan', subject || '_sk', 'relationships' FROM subjects
),
failed AS (
    SELECT table_name, column_name, 'unique' AS test_name
    FROM primary_keys
    GROUP BY table_name, column_name, key_value
    HAVING count(key_value) > 1
    UNION ALL
    SELECT table_name, column_name, 'not_null' FROM primary_keys WHERE key_value IS NULL
    UNION ALL
    SELECT 'fact_loan', column_name, 'relationships'
    FROM fact_keys ANTI JOIN primary_keys USING (column_name, key_value)
    WHERE key_value IS NOT NULL
)
SELECT table_name, column_name, test_name, count(failed.test_name) AS failures, failures = 0 AS passed
FROM tests LEFT JOIN failed USING (table_name, column_name, test_name)
GROUP BY table_name, column_name, test_name
