SELECT
    id::VARCHAR AS loan_id, address_state, application_type, emp_length, emp_title, grade, home_ownership,
    CASE WHEN regexp_full_match(issue_date, '(?s)\d{4}.\d\d.\d\d.*') AND issue_date[1:4] <> '0000'
         THEN try_strptime(issue_date[6:7] || '.' || issue_date[9:10] || '.' || issue_date[1:4], '%d.%m.%Y')
    END AS issue_date,
    list_transform([COLUMNS('(last_credit_pull|last_payment|next_payment)_date')], lambda written:
        CASE WHEN regexp_full_match(written, ' *\d\d?/\d\d?/\d{4} *') AND NOT contains(written, '0000')
             THEN try_strptime(trim(written), '%m/%d/%Y') END
    )[1] AS "\0",
    last_updated, loan_status, member_id::VARCHAR AS member_id, purpose, sub_grade, term, verification_status,
    list_transform([
        replace(COLUMNS('annual_income|dti|installment|int_rate|loan_amount|total_acc|total_payment'), ',', '')
    ], lambda written:
        CASE WHEN regexp_full_match(written, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
              AND isfinite(try_cast(written AS DOUBLE))
             THEN try_cast(written AS DOUBLE) END
    )[1] AS "\0",
    is_deleted IS TRUE AS is_deleted,
    'sqlserver' AS source_system $new_columns
FROM $table
