WITH unmatched AS ((FROM staged_2 EXCEPT FROM staged_3) UNION ALL (FROM staged_3 EXCEPT FROM staged_2)),
loans AS (
    SELECT source_system, loan_id,
        CASE WHEN min(extract_no) = 3 THEN 'added' WHEN max(extract_no) = 2 THEN 'removed' ELSE 'changed' END
            AS change_type,
        max(last_updated) FILTER (extract_no = 2) AS old_last_updated,
        max(last_updated) FILTER (extract_no = 3) AS new_last_updated
    FROM staged_extracts SEMI JOIN unmatched USING (source_system, loan_id)
    WHERE extract_no > 1
    GROUP BY source_system, loan_id
)
SELECT *,
    change_type = 'changed' AND ifnull(new_last_updated, '-infinity') <= ifnull(old_last_updated, '-infinity')
        AS is_silent
FROM loans
