SELECT md5(label) AS purpose_sk, label AS purpose, valid_from, valid_to, is_current
FROM stored_labels
WHERE table_name = 'dim_purpose'
