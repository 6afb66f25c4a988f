SELECT 1 AS from_extract, earlier.loan_status AS from_status, later.loan_status AS to_status, earlier.loan_amount
FROM book_1 AS earlier JOIN book_2 AS later USING (loan_id)
UNION ALL
SELECT 2, earlier.loan_status, later.loan_status, earlier.loan_amount
FROM book_2 AS earlier JOIN book_3 AS later USING (loan_id)
