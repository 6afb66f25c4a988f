WITH versions AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY customer_id) AS is_first FROM customer_periods
)
SELECT loan_id, member_id, issue_date, loan_amount,
    CASE WHEN valid_from <= issue_date THEN 'in_force' WHEN is_first THEN 'earliest' ELSE 'none' END AS match_type,
    valid_from, emp_title, emp_length, home_ownership
FROM rebuilt_base_3
LEFT JOIN versions
    ON customer_id = member_id AND (valid_from <= issue_date OR is_first) AND issue_date < ifnull(valid_to, 'infinity')
