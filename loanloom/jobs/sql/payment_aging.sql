SELECT grade,
    CASE WHEN days > 90 THEN 'days_over_90' WHEN days > 60 THEN 'days_61_90' WHEN days > 30 THEN 'days_31_60'
         WHEN days > 0 THEN 'days_1_30' WHEN days <= 0 THEN 'not_due' ELSE 'unknown' END AS bucket,
    count(*) AS loan_count, sum(loan_amount) AS funded_amount, sum(installment) AS installment_total
FROM (SELECT *, DATE '2024-03-01' - next_payment_date::DATE AS days FROM book_3 WHERE is_open)
GROUP BY ALL
