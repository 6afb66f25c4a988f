WITH observed AS (
    FROM staged_extracts
    WHERE NOT is_deleted AND member_id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY member_id, last_updated
        ORDER BY loan_id DESC, source_system DESC, emp_title DESC, emp_length DESC, home_ownership DESC
    )
),
starts AS (
    FROM observed
    QUALIFY [emp_title, emp_length, home_ownership] IS DISTINCT FROM
        lag([emp_title, emp_length, home_ownership]) OVER (PARTITION BY member_id ORDER BY last_updated)
)
SELECT md5(member_id) AS customer_sk, member_id AS customer_id, emp_title, emp_length, home_ownership,
    last_updated AS valid_from,
    lead(last_updated) OVER (PARTITION BY member_id ORDER BY last_updated) AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
