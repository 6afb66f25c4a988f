SELECT member_id,
    (SELECT count(*) FROM stored_staging_3 WHERE member_id = stored.member_id) AS staging_rows,
    (SELECT count(*) FROM stored_customers_3 WHERE customer_id = stored.member_id) AS customer_rows,
    (SELECT count(*) FROM stored_base_3 WHERE member_id = stored.member_id) AS base_rows,
    (SELECT count(*) FROM stored_facts_3 WHERE customer_sk = md5(stored.member_id)) AS fact_rows
FROM (
    SELECT member_id FROM stored_staging_3
    UNION SELECT customer_id FROM stored_customers_3
    UNION SELECT member_id FROM stored_base_3
    EXCEPT SELECT member_id FROM staged_3 WHERE NOT is_deleted
) AS stored
WHERE member_id IS NOT NULL
