WITH batch AS (
    FROM staged_changes
    WHERE last_updated > (SELECT ifnull(max(last_updated), TIMESTAMP '1900-01-01') FROM database_3)
),
loaded AS (FROM database_3 ANTI JOIN batch USING (loan_id) UNION ALL BY NAME FROM batch),
counts AS (
    SELECT true AS applied, count(*) AS row_count, count(COLUMNS(*)) FROM loaded
    UNION ALL BY NAME
    SELECT false AS applied, count(*) AS row_count, count(COLUMNS(*)) FROM database_3
),
policies(policy, applied, left_out) AS (
    VALUES ('ignore', true, ['servicer', 'hardship_flag']), ('append_new_columns', true, []),
        ('sync_all_columns', true, ['total_acc']), ('fail', false, [])
)
SELECT policy, column_name, applied, row_count, non_null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (applied, row_count)) INTO NAME column_name VALUE non_null_count)
JOIN policies USING (applied)
WHERE NOT list_contains(left_out, column_name)
