SELECT id, model_name, load_time, row_count::BIGINT AS row_count,
    lag(row_count::BIGINT) OVER (PARTITION BY model_name ORDER BY load_time, id) AS previous_count,
    row_count - previous_count AS row_change,
    (5 * abs(row_change) > abs(previous_count)) IS TRUE AS alert
FROM audit_log
WHERE model_name IS NOT NULL AND row_count IS NOT NULL AND load_time IS NOT NULL
