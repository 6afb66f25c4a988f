SELECT loan_id, customer_sk, md5(purpose) AS purpose_sk, creditgrade_sk, md5(loan_status) AS loanstatus_sk,
    md5(term) AS term_sk, md5(verification_status) AS verification_sk, md5(address_state) AS location_sk,
    annual_income, loan_amount, int_rate, installment, total_payment, total_acc, dti,
    issue_date, last_payment_date, next_payment_date, last_updated
FROM ${prefix}_base_$n
LEFT JOIN (FROM ${prefix}_customers_$n WHERE is_current) ON customer_id = member_id
LEFT JOIN (FROM ${prefix}_grades_$n WHERE is_current) USING (grade, sub_grade)
