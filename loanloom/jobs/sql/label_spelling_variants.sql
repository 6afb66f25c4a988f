WITH counts AS (
    SELECT column_name, label, lower(trim(label, ' ')) AS plain, count(*) AS row_count
    FROM (
        UNPIVOT rebuilt_base_3 ON purpose, grade, sub_grade, loan_status, term, verification_status, address_state
        INTO NAME column_name VALUE label
    )
    GROUP BY ALL
),
usual AS (
    SELECT column_name, plain, first(label ORDER BY row_count DESC, label) AS usual_label,
        max(row_count) AS usual_row_count
    FROM counts
    GROUP BY ALL
)
SELECT * EXCLUDE (plain) FROM counts JOIN usual USING (column_name, plain) WHERE label <> usual_label
