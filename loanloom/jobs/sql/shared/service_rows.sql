SELECT
    id::VARCHAR AS loan_id, address_state, application_type, emp_length, emp_title, grade, home_ownership,
    list_transform([COLUMNS('.*_date|last_updated')], lambda written:
        CASE WHEN regexp_full_match(written, ' *\d\d?-\d\d?-\d{4} *') AND NOT contains(written, '0000')
             THEN try_strptime(trim(written), '%d-%m-%Y') END
    )[1] AS "\0",
    loan_status, member_id::VARCHAR AS member_id, purpose, sub_grade, term, verification_status,
    list_transform([
        replace(COLUMNS('annual_income|dti|installment|int_rate|loan_amount|total_acc|total_payment'), ',', '')
    ], lambda written:
        CASE WHEN regexp_full_match(written, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
              AND isfinite(try_cast(written AS DOUBLE))
             THEN try_cast(written AS DOUBLE) END
    )[1] AS "\0",
    -- The spellings that mean "deleted".
    (is_deleted IN ('1', 'true', 'True', 't', 'T')) IS TRUE AS is_deleted,
    'api' AS source_system
FROM $table
