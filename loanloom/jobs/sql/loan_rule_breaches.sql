WITH verdicts AS (
    SELECT source_system,
        loan_amount > 0 AS amount_is_positive,
        installment > 0 AS installment_is_positive,
        annual_income >= 0 AS income_is_not_negative,
        total_payment >= 0 AS payments_are_not_negative,
        int_rate >= 0 AND int_rate <= 1 AS rate_is_a_fraction,
        ('0' || regexp_extract(term, '\d+'))::DOUBLE BETWEEN 1 AND 600 AS term_names_months,
        left(sub_grade, length(grade)) = grade AS sub_grade_belongs_to_grade,
        issue_date <= last_payment_date AS paid_after_issue,
        issue_date <= last_updated AS updated_after_issue,
        CASE WHEN loan_status IN ('Fully Paid', 'Charged Off') THEN next_payment_date IS NULL END
            AS closed_loan_has_nothing_due,
        CASE WHEN loan_status = 'Fully Paid' THEN total_payment >= loan_amount END AS repaid_loan_returned_its_amount
    FROM staged_3
    WHERE NOT is_deleted
)
SELECT source_system, rule, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS broken_rows
FROM verdicts UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(* EXCLUDE (source_system))))
GROUP BY ALL
