SELECT loan_id, member_id AS customer_id, customers.emp_title, customers.emp_length, customers.home_ownership,
    address_state, grade, sub_grade, purpose, term, verification_status, loan_status, category AS loan_status_category,
    annual_income, loan_amount, int_rate, installment, total_payment, total_acc, dti,
    issue_date, year(issue_date)::INT AS issue_year
FROM book_3 LEFT JOIN latest_customers_3 AS customers ON customers.customer_id = member_id
