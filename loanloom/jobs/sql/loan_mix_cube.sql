SELECT grouping(address_state, purpose, term, verification_status)::INT AS rolled_up,
    address_state, purpose, term, verification_status,
    count(*) AS loan_count, count(DISTINCT member_id) AS borrower_count, count(*) FILTER (is_bad) AS bad_count,
    sum(loan_amount) AS funded_amount
FROM book_3
GROUP BY CUBE (address_state, purpose, term, verification_status)
HAVING count(*) > 0
