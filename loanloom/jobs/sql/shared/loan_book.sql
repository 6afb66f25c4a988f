SELECT *,
    (loan_status = 'Charged Off') IS TRUE AS is_bad,
    (loan_status IN ('Fully Paid', 'Charged Off')) IS NOT TRUE AS is_open,
    CASE WHEN loan_status IS NULL THEN NULL WHEN is_bad THEN 'Bad Loan'
         WHEN loan_status IN ('Fully Paid', 'Current') THEN 'Good Loan' ELSE 'Other' END AS category,
    list_filter([try_cast(regexp_extract(term, '\d+') AS INT)], lambda n: n BETWEEN 1 AND 600)[1] AS term_months
FROM $rows
WHERE NOT is_deleted
