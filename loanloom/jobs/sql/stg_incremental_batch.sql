SELECT *,
    (SELECT ifnull(max(last_updated), TIMESTAMP '1900-01-01') FROM staged_1) AS mark,
    if(loan_id IN (SELECT loan_id FROM staged_1), 'replace', 'insert') AS action
FROM staged_2
WHERE last_updated > mark
