WITH sides AS (
    SELECT * REPLACE (
        last_updated::DATE AS last_updated,
        -- Adding zero makes a negative zero print like zero.
        annual_income + 0 AS annual_income, dti + 0 AS dti, installment + 0 AS installment, int_rate + 0 AS int_rate,
        loan_amount + 0 AS loan_amount, total_acc + 0 AS total_acc, total_payment + 0 AS total_payment
    )
    FROM (FROM newest_in_database UNION ALL FROM newest_in_service)
),
cells AS (
    SELECT loan_id, column_name, if(count(*) = 2, 'both', min(source_system) || '_only') AS presence,
        count(DISTINCT [value]) > 1 AS differs
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (loan_id, source_system))))
    GROUP BY loan_id, column_name
)
SELECT loan_id, presence,
    if(presence = 'both', ifnull(string_agg(column_name, ',' ORDER BY column_name) FILTER (differs), ''), NULL)
        AS differing_columns,
    if(presence = 'both', count(*) FILTER (differs), NULL)::INT AS differing_count
FROM cells
GROUP BY loan_id, presence
