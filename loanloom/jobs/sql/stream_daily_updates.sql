SELECT last_updated::DATE AS update_day, loan_status, count(*) AS row_count,
    count(*) FILTER (is_deleted) AS deleted_rows, count(*) - count(loan_id || member_id) AS keyless_rows,
    sum(loan_amount) AS amount_total
FROM staged_changes
GROUP BY ALL
