SELECT column_name, 'dim_' || replace(column_name, '_sk', '') AS parent_table, key_value, loan_id
FROM (UNPIVOT rebuilt_facts_3 ON COLUMNS('.*_sk') INTO NAME column_name VALUE key_value)
ANTI JOIN primary_keys USING (column_name, key_value)
