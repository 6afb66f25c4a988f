-- Each value of the five one-column dimensions, with the load that brought it in.
WITH loads AS (
    SELECT 1 AS load_no, * FROM stored_staging_1
    UNION ALL SELECT 2, * FROM stored_staging_2
    UNION ALL SELECT 3, * FROM stored_staging_3
),
labels AS (
    SELECT load_no, loan_status AS dim_loanstatus, address_state AS dim_location, purpose AS dim_purpose,
        term AS dim_term, verification_status AS dim_verification
    FROM loads
    WHERE NOT is_deleted
)
SELECT table_name, label, min(load_no) AS load_no,
    make_timestamp(2024, min(load_no), 1, 0, 0, 0) AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current
FROM (UNPIVOT labels ON COLUMNS('dim_.*') INTO NAME table_name VALUE label)
GROUP BY table_name, label
