-- What each of the three runs writes to each table, and the table's size and mark afterwards.
WITH runs AS (
    SELECT run_no, unnest([
        'stg_loans_union', 'dim_creditgrade', 'dim_customer', 'dim_loanstatus', 'dim_location', 'dim_purpose',
        'dim_term', 'dim_verification', 'fact_base', 'fact_loan'
    ]) AS table_name
    FROM (VALUES (1), (2), (3)) AS numbers(run_no)
),
contents(run_no, table_name, last_updated) AS (
    SELECT 1, 'stg_loans_union', last_updated FROM stored_staging_1
    UNION ALL SELECT 2, 'stg_loans_union', last_updated FROM stored_staging_2
    UNION ALL SELECT 3, 'stg_loans_union', last_updated FROM stored_staging_3
    UNION ALL SELECT 1, 'fact_base', last_updated FROM stored_base_1
    UNION ALL SELECT 2, 'fact_base', last_updated FROM stored_base_2
    UNION ALL SELECT 3, 'fact_base', last_updated FROM stored_base_3
    UNION ALL SELECT 1, 'fact_loan', last_updated FROM stored_facts_1
    UNION ALL SELECT 2, 'fact_loan', last_updated FROM stored_facts_2
    UNION ALL SELECT 3, 'fact_loan', last_updated FROM stored_facts_3
    UNION ALL SELECT 1, 'dim_customer', NULL FROM stored_customers_1
    UNION ALL SELECT 2, 'dim_customer', NULL FROM stored_customers_2
    UNION ALL SELECT 3, 'dim_customer', NULL FROM stored_customers_3
    UNION ALL SELECT 1, 'dim_creditgrade', NULL FROM stored_grades_1
    UNION ALL SELECT 2, 'dim_creditgrade', NULL FROM stored_grades_2
    UNION ALL SELECT 3, 'dim_creditgrade', NULL FROM stored_grades_3
    UNION ALL SELECT unnest(range(load_no, 4)), table_name, NULL FROM stored_labels
),
sizes AS (
    SELECT runs.run_no, table_name, count(contents.run_no) AS row_count, max(last_updated) AS mark,
        lag(row_count, 1, 0) OVER by_run AS rows_before,
        ifnull(lag(mark) OVER by_run, TIMESTAMP '1900-01-01') AS mark_before
    FROM runs LEFT JOIN contents USING (run_no, table_name)
    GROUP BY runs.run_no, table_name
    WINDOW by_run AS (PARTITION BY table_name ORDER BY runs.run_no)
),
written AS (
    SELECT run_no, table_name
    FROM contents JOIN sizes USING (run_no, table_name)
    WHERE run_no = 1 OR last_updated > mark_before
    UNION ALL SELECT 2, 'dim_customer' FROM changed_customers_2
    UNION ALL SELECT 3, 'dim_customer' FROM changed_customers_3
    UNION ALL SELECT 2, 'dim_creditgrade' FROM changed_grades_2
    UNION ALL SELECT 3, 'dim_creditgrade' FROM changed_grades_3
    UNION ALL SELECT load_no, table_name FROM stored_labels WHERE load_no > 1
)
SELECT sizes.run_no, table_name, if(sizes.run_no = 1, 'Full', 'Incremental') AS load_type,
    count(written.run_no) AS rows_written, rows_before + rows_written - row_count AS rows_removed, row_count, mark
FROM sizes LEFT JOIN written USING (run_no, table_name)
GROUP BY sizes.run_no, table_name, rows_before, row_count, mark
