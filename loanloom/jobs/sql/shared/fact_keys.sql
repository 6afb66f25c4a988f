-- Every dimension key of the first extract's loan facts, null or not.
SELECT column_name, key_value, loan_id, loan_amount, last_updated
FROM rebuilt_facts_1
UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (COLUMNS('.*_sk')))
