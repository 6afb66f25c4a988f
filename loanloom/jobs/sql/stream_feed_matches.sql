SELECT loan_id, db.last_updated AS sqlserver_updated, api.last_updated AS api_updated,
    db.loan_status AS sqlserver_status, api.loan_status AS api_status,
    (db.loan_status, db.member_id, db.total_payment)
        IS NOT DISTINCT FROM (api.loan_status, api.member_id, api.total_payment)
        AS agrees
FROM database_3 AS db JOIN service_3 AS api USING (loan_id)
WHERE db.last_updated BETWEEN api.last_updated - INTERVAL 72 HOUR AND api.last_updated + INTERVAL 72 HOUR
