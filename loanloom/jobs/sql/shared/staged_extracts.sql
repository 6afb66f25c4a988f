SELECT 1 AS extract_no, * FROM staged_1
UNION ALL SELECT 2, * FROM staged_2
UNION ALL SELECT 3, * FROM staged_3
