WITH RECURSIVE schedule AS (
    SELECT (date_trunc('month', issue_date) + INTERVAL 1 MONTH)::DATE AS due_month, term_months AS months_left,
        loan_amount AS balance, int_rate / 12 AS rate, installment
    FROM book_3
    WHERE loan_status = 'Current' AND issue_date IS NOT NULL AND loan_amount > 0 AND installment > 0
        AND int_rate BETWEEN 0 AND 1 AND term_months IS NOT NULL
    UNION ALL
    SELECT (due_month + INTERVAL 1 MONTH)::DATE, months_left - 1,
        greatest(balance + balance * rate - installment, 0), rate, installment
    FROM schedule
    WHERE months_left > 1
)
SELECT due_month, count(*) AS loan_count, sum(balance) AS opening_balance, sum(balance * rate) AS interest_due,
    sum(least(balance + balance * rate, if(months_left > 1, installment, NULL))) AS payment_due
FROM schedule
GROUP BY due_month
