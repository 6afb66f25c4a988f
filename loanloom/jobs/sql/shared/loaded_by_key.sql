FROM $stored ANTI JOIN $changes USING ($key)
UNION ALL
SELECT * EXCLUDE (change_type) FROM $changes
