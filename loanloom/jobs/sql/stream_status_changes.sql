SELECT loan_id, last_updated AS changed_at, lag(last_updated) OVER history AS previous_at,
    lag(max(loan_status)) OVER history AS from_status, max(loan_status) AS to_status
FROM (FROM database_3 UNION ALL BY NAME FROM staged_changes)
WHERE NOT is_deleted AND loan_id IS NOT NULL AND last_updated IS NOT NULL AND loan_status IS NOT NULL
GROUP BY loan_id, last_updated
WINDOW history AS (PARTITION BY loan_id ORDER BY last_updated)
QUALIFY from_status <> to_status
