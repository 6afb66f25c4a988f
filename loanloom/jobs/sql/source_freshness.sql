WITH deliveries AS (
    SELECT extract_no, unnest(['sqlserver', 'api']) AS source_system FROM (VALUES (1), (2), (3)) AS numbers(extract_no)
),
totals AS (
    SELECT extract_no, source_system, count(is_deleted) AS row_count,
        count(is_deleted) - count(last_updated) AS untimed_rows, max(last_updated) AS newest
    FROM deliveries LEFT JOIN staged_extracts USING (extract_no, source_system)
    GROUP BY extract_no, source_system
),
marks AS (
    SELECT extract_no + 1 AS extract_no, source_system, ifnull(newest, TIMESTAMP '1900-01-01') AS own,
        max(own) OVER (PARTITION BY totals.extract_no) AS shared
    FROM totals
),
skipped AS (
    SELECT extract_no, source_system, count(*) FILTER (last_updated > own AND last_updated <= shared) AS skipped_rows
    FROM marks LEFT JOIN staged_extracts USING (extract_no, source_system)
    GROUP BY extract_no, source_system
)
SELECT totals.*,
    floor((epoch_us(make_timestamp(2024, extract_no, 1, 0, 0, 0)) - epoch_us(newest)) / 1e6)::BIGINT AS lag_seconds,
    skipped_rows
FROM totals LEFT JOIN skipped USING (extract_no, source_system)
