WITH unmatched AS (
    (FROM stored_base_3 EXCEPT ALL FROM rebuilt_base_3) UNION ALL (FROM rebuilt_base_3 EXCEPT ALL FROM stored_base_3)
),
kept AS (SELECT loan_id, count(*) AS copies, sum(total_payment) AS paid FROM stored_base_3 GROUP BY loan_id),
fresh AS (SELECT loan_id, count(*) AS copies, sum(total_payment) AS paid FROM rebuilt_base_3 GROUP BY loan_id)
SELECT loan_id,
    CASE WHEN kept.copies IS NULL THEN 'missing'
         WHEN fresh.copies IS NOT NULL THEN 'outdated'
         WHEN loan_id IN (SELECT loan_id FROM staged_3) THEN 'deleted_at_source'
         ELSE 'gone_at_source' END AS drift,
    ifnull(kept.copies, 0) AS incremental_rows, ifnull(fresh.copies, 0) AS rebuilt_rows,
    kept.paid AS incremental_payment, fresh.paid AS rebuilt_payment
FROM (SELECT DISTINCT loan_id FROM unmatched WHERE loan_id IS NOT NULL)
LEFT JOIN kept USING (loan_id)
LEFT JOIN fresh USING (loan_id)
