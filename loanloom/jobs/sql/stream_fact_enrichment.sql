WITH keyed AS (
    SELECT loan_id, last_updated, loan_amount,
        if(member_id IN (SELECT member_id FROM rebuilt_base_3), md5(member_id), NULL) AS customer_sk,
        if(purpose IN (SELECT purpose FROM rebuilt_base_3), md5(purpose), NULL) AS purpose_sk,
        creditgrade_sk,
        if(loan_status IN (SELECT loan_status FROM rebuilt_base_3), md5(loan_status), NULL) AS loanstatus_sk,
        if(term IN (SELECT term FROM rebuilt_base_3), md5(term), NULL) AS term_sk,
        if(verification_status IN (SELECT verification_status FROM rebuilt_base_3), md5(verification_status), NULL)
            AS verification_sk,
        if(address_state IN (SELECT address_state FROM rebuilt_base_3), md5(address_state), NULL) AS location_sk
    FROM staged_changes LEFT JOIN rebuilt_grades_3 USING (grade, sub_grade)
    WHERE NOT is_deleted
)
SELECT *, (7 - list_count([*COLUMNS('.*_sk')]))::INT AS missing_keys FROM keyed
