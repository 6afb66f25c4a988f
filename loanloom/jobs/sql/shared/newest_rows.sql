FROM $rows
WHERE loan_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id
    ORDER BY last_updated DESC, source_system = 'sqlserver' DESC,
        address_state DESC, application_type DESC, emp_length DESC, emp_title DESC, grade DESC, home_ownership DESC,
        issue_date DESC, last_credit_pull_date DESC, last_payment_date DESC, next_payment_date DESC,
        loan_status DESC, member_id DESC, purpose DESC, sub_grade DESC, term DESC, verification_status DESC,
        annual_income DESC, dti DESC, installment DESC, int_rate DESC, loan_amount DESC, total_acc DESC,
        total_payment DESC, is_deleted DESC
)
