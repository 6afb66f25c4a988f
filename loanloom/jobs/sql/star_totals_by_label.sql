WITH labelled AS (
    SELECT loan_amount, total_payment, purpose AS dim_purpose, grade || '-' || sub_grade AS dim_creditgrade,
        loan_status AS dim_loanstatus, term AS dim_term, verification_status AS dim_verification,
        address_state AS dim_location
    FROM rebuilt_base_3 LEFT JOIN rebuilt_customers_3 ON customer_id = member_id
)
SELECT dimension, label, count(*) AS fact_rows, sum(loan_amount) AS funded_amount, sum(total_payment) AS received_amount
FROM labelled UNPIVOT INCLUDE NULLS (label FOR dimension IN (COLUMNS('dim_.*')))
GROUP BY ALL
