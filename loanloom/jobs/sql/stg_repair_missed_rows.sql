WITH unmatched AS (
    (FROM staged_3 EXCEPT ALL FROM stored_staging_3) UNION ALL (FROM stored_staging_3 EXCEPT ALL FROM staged_3)
),
held AS (SELECT loan_id, count(*) AS copies, max(last_updated) AS newest FROM stored_staging_3 GROUP BY loan_id),
sent AS (SELECT loan_id, count(*) AS copies, max(last_updated) AS newest FROM staged_3 GROUP BY loan_id)
SELECT loan_id, if(held.copies IS NULL, 'missing', 'outdated') AS reason,
    ifnull(held.copies, 0) AS stored_rows, sent.copies AS extract_rows,
    held.newest AS stored_last_updated, sent.newest AS extract_last_updated
FROM sent SEMI JOIN unmatched USING (loan_id) LEFT JOIN held USING (loan_id)
