SELECT date_trunc('month', issue_date)::DATE AS issue_month, loan_status, count(*) AS row_count,
    sum(ifnull(loan_amount, 0)) AS funded_amount, sum(ifnull(total_payment, 0)) AS received_amount
FROM stored_base_3
GROUP BY ALL
