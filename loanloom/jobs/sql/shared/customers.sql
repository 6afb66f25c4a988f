SELECT DISTINCT md5(member_id) AS customer_sk, member_id AS customer_id, emp_title, emp_length, home_ownership,
    $time AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current
FROM $rows
WHERE NOT is_deleted AND member_id IS NOT NULL
