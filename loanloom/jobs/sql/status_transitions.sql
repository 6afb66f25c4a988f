SELECT from_extract, from_status, to_status, count(*) AS loan_count,
    loan_count / sum(loan_count) OVER (PARTITION BY from_extract, from_status) AS share,
    sum(loan_amount) AS moved_amount
FROM status_moves
GROUP BY from_extract, from_status, to_status
