SELECT loan_id, md5(member_id) AS customer_sk, md5(purpose) AS purpose_sk, creditgrade_sk,
    md5(loan_status) AS loanstatus_sk, md5(term) AS term_sk, md5(verification_status) AS verification_sk,
    md5(address_state) AS location_sk,
    annual_income, loan_amount, int_rate, installment, total_payment, total_acc, dti,
    issue_date, last_payment_date, next_payment_date, last_updated
FROM book_3 AS loans
JOIN rebuilt_grades_3 AS grades
    ON loans.grade IS NOT DISTINCT FROM grades.grade AND loans.sub_grade IS NOT DISTINCT FROM grades.sub_grade
