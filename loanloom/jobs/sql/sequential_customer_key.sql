SELECT row_number() OVER (ORDER BY customer_id, emp_title, emp_length, home_ownership) AS customer_sk, *
FROM (
    SELECT DISTINCT member_id AS customer_id, emp_title, emp_length, home_ownership FROM staged_1 WHERE NOT is_deleted
)
