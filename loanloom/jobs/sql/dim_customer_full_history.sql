WITH seen AS (
    SELECT *, month(valid_from) - row_number() OVER (
        PARTITION BY customer_id, emp_title, emp_length, home_ownership ORDER BY valid_from
    ) AS unbroken_run
    FROM (FROM latest_customers_1 UNION ALL FROM latest_customers_2 UNION ALL FROM latest_customers_3)
)
SELECT customer_sk, customer_id, emp_title, emp_length, home_ownership,
    min(valid_from) AS valid_from,
    nullif(max(valid_from), TIMESTAMP '2024-03-01') + INTERVAL 1 MONTH AS valid_to,
    max(valid_from) = TIMESTAMP '2024-03-01' AS is_current
FROM seen
GROUP BY customer_sk, customer_id, emp_title, emp_length, home_ownership, unbroken_run
