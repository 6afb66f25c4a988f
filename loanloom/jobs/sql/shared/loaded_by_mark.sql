WITH mark AS (SELECT ifnull(max(last_updated), TIMESTAMP '1900-01-01') FROM $stored),
batch AS (FROM $offered WHERE last_updated > (FROM mark))
FROM $stored ANTI JOIN batch USING (loan_id)
UNION ALL
FROM batch
