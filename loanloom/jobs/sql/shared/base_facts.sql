SELECT loan_id, member_id, grade, sub_grade, purpose, loan_status, term, verification_status, address_state,
    annual_income, loan_amount, int_rate, installment, total_acc, total_payment, dti,
    issue_date, last_payment_date, next_payment_date, last_credit_pull_date, last_updated, is_deleted
FROM $rows
WHERE NOT is_deleted
