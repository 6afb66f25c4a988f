SELECT customer_id, variant_count, count(*) AS base_rows, count(*) * variant_count AS fact_rows,
    sum(loan_amount) * (variant_count - 1) AS overstated_amount
FROM rebuilt_base_1
JOIN (SELECT customer_id, count(*) AS variant_count FROM rebuilt_customers_1 GROUP BY ALL) ON customer_id = member_id
WHERE variant_count > 1
GROUP BY customer_id, variant_count
