WITH arrivals AS (
    SELECT received_at::DATE AS arrival_day, last_updated, last_updated > received_at + INTERVAL 1 DAY AS is_ahead
    FROM sqlsrv_arrivals
),
marks AS (
    SELECT days.arrival_day,
        ifnull(max(last_updated), TIMESTAMP '1900-01-01') AS mark,
        ifnull(max(last_updated) FILTER (NOT is_ahead), TIMESTAMP '1900-01-01') AS sound_mark
    FROM (SELECT DISTINCT arrival_day FROM arrivals) AS days
    LEFT JOIN arrivals ON arrivals.arrival_day < days.arrival_day AND last_updated > TIMESTAMP '1900-01-01'
    GROUP BY days.arrival_day
)
SELECT arrival_day, mark, count(*) AS row_count,
    count(*) FILTER (last_updated IS NULL OR last_updated <= mark) AS late_rows,
    count(*) FILTER (is_ahead) AS wrong_clock_rows,
    count(*) FILTER (last_updated > sound_mark AND last_updated <= mark) AS late_by_wrong_clock
FROM arrivals JOIN marks USING (arrival_day)
GROUP BY arrival_day, mark
