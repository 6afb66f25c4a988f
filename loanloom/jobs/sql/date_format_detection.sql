WITH checked(source_system, column_name) AS (
    SELECT source_system, unnest(['issue_date', 'last_credit_pull_date', 'last_payment_date', 'next_payment_date'])
    FROM (VALUES ('sqlserver'), ('api')) AS feeds(source_system)
    UNION ALL SELECT 'api', 'last_updated'
),
raw_rows AS (
    SELECT 'sqlserver' AS source_system, COLUMNS('.*_date') FROM sqlsrv_loans_1
    UNION ALL BY NAME
    SELECT 'api' AS source_system, COLUMNS('.*_date'), last_updated FROM api_loans_1
),
trials AS (
    SELECT source_system, column_name, split_part(trim(raw_value, ' '), ' ', 1) AS written,
        unnest(range(6)) AS position,
        unnest(['YYYY-MM-DD', 'YYYY-DD-MM', 'MM/DD/YYYY', 'DD/MM/YYYY', 'MM-DD-YYYY', 'DD-MM-YYYY']) AS layout,
        unnest([
            try_strptime(written, '%Y-%m-%d'), try_strptime(written, '%Y-%d-%m'), try_strptime(written, '%m/%d/%Y'),
            try_strptime(written, '%d/%m/%Y'), try_strptime(written, '%m-%d-%Y'), try_strptime(written, '%d-%m-%Y')
        ]) AS parsed
    FROM checked
    LEFT JOIN (UNPIVOT raw_rows ON COLUMNS(* EXCLUDE (source_system)) INTO NAME column_name VALUE raw_value)
        USING (source_system, column_name)
)
SELECT source_system, column_name, layout, count(written) AS value_count,
    count(*) FILTER (
        year(parsed) > 0
        AND regexp_full_match(written, replace(replace(replace(layout, 'YYYY', '\d{4}'), 'MM', '\d\d?'), 'DD', '\d\d?'))
    ) AS match_count,
    match_count > 0
        AND 1 = row_number() OVER (PARTITION BY source_system, column_name ORDER BY match_count DESC, position)
        AS is_best
FROM trials
GROUP BY source_system, column_name, layout, position
