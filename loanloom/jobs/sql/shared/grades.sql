SELECT DISTINCT
    -- The text that stands for a null inside a key.
    md5(ifnull(grade, '_dbt_utils_surrogate_key_null_') || '-' || ifnull(sub_grade, '_dbt_utils_surrogate_key_null_'))
        AS creditgrade_sk,
    grade, sub_grade, $time AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current
FROM $rows
WHERE NOT is_deleted
