WITH months AS (
    SELECT date_trunc('month', issue_date)::DATE AS issue_month, count(*) AS loan_count,
        sum(ifnull(loan_amount, 0)) AS funded_amount, sum(ifnull(total_payment, 0)) AS received_amount
    FROM book_3
    WHERE issue_date IS NOT NULL
    GROUP BY ALL
)
SELECT months.*,
    sum(months.funded_amount) OVER (PARTITION BY year(months.issue_month) ORDER BY months.issue_month) AS ytd_funded,
    months.funded_amount / nullif(earlier.funded_amount, 0) AS funded_ratio
FROM months LEFT JOIN months AS earlier ON earlier.issue_month + INTERVAL 1 MONTH = months.issue_month
