WITH loans AS (
    SELECT is_bad, date_trunc('quarter', issue_date)::DATE AS vintage,
        greatest(date_diff('month', issue_date, last_payment_date), 0)::INT AS months_paid,
        count(*) OVER (PARTITION BY vintage) AS vintage_loans
    FROM book_3
    WHERE issue_date IS NOT NULL
)
SELECT vintage, months_paid, count(*) AS bad_count, vintage_loans,
    sum(bad_count) OVER (PARTITION BY vintage ORDER BY months_paid) / vintage_loans AS cumulative_bad_rate
FROM loans
WHERE is_bad
GROUP BY vintage, months_paid, vintage_loans
