WITH batch_2 AS (
    FROM staged_2 AS sent
    WHERE last_updated > (
        SELECT ifnull(max(last_updated), TIMESTAMP '1900-01-01') FROM staged_1 WHERE source_system = sent.source_system
    )
),
after_2 AS (FROM staged_1 ANTI JOIN batch_2 USING (source_system, loan_id) UNION ALL FROM batch_2),
batch_3 AS (
    FROM staged_3 AS sent
    WHERE last_updated > (
        SELECT ifnull(max(last_updated), TIMESTAMP '1900-01-01') FROM after_2 WHERE source_system = sent.source_system
    )
)
FROM after_2 ANTI JOIN batch_3 USING (source_system, loan_id) UNION ALL FROM batch_3
