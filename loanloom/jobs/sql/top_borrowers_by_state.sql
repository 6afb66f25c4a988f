SELECT address_state,
    row_number() OVER (PARTITION BY address_state ORDER BY round(sum(loan_amount), 2) DESC, member_id)::INT AS position,
    member_id, count(*) AS open_loans, sum(loan_amount) AS exposure,
    exposure / sum(exposure) OVER (PARTITION BY address_state) AS state_share
FROM book_3
WHERE member_id IS NOT NULL AND address_state IS NOT NULL AND loan_amount > 0 AND is_open
GROUP BY address_state, member_id
QUALIFY position <= 10
