SELECT md5(label) AS loanstatus_sk, label AS loan_status,
    CASE label WHEN 'Fully Paid' THEN 'Good Loan' WHEN 'Current' THEN 'Good Loan' WHEN 'Charged Off' THEN 'Bad Loan'
               ELSE 'Other' END AS loan_status_category,
    valid_from, valid_to, is_current
FROM stored_labels
WHERE table_name = 'dim_loanstatus'
