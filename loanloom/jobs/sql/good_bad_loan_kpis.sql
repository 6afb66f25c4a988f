SELECT category, count(*) AS loan_count, count(*) / (SELECT count(*) FROM book_3) AS loan_share,
    sum(loan_amount) AS funded_amount, sum(total_payment) AS received_amount,
    avg(int_rate) AS avg_int_rate, avg(dti) AS avg_dti
FROM book_3
GROUP BY category
