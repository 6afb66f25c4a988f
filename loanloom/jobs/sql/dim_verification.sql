SELECT md5(label) AS verification_sk, label AS verification_status, valid_from, valid_to, is_current
FROM stored_labels
WHERE table_name = 'dim_verification'
