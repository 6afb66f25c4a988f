WITH applied AS (
    SELECT sent.* REPLACE (held.total_acc AS total_acc), if(held.loan_id IS NULL, 'inserted', 'updated') AS action
    FROM newest_changes AS sent LEFT JOIN newest_in_database AS held ON sent.loan_id = held.loan_id
    WHERE held.loan_id IS NULL OR sent.last_updated > ifnull(held.last_updated, '-infinity')
)
FROM (
    SELECT *, 'kept' AS action FROM newest_in_database ANTI JOIN applied USING (loan_id)
    UNION ALL BY NAME FROM applied
)
WHERE NOT is_deleted
