WITH batch AS (
    FROM staged_changes
    WHERE last_updated > (SELECT ifnull(max(last_updated), TIMESTAMP '1900-01-01') FROM database_3)
)
SELECT * EXCLUDE (total_acc) FROM database_3 ANTI JOIN batch USING (loan_id)
UNION ALL BY NAME
FROM batch
