SELECT table_name, column_name, key_value, count(*) AS row_count
FROM primary_keys
GROUP BY ALL
HAVING count(key_value) > 1
