SELECT md5(label) AS term_sk, label AS term, valid_from, valid_to, is_current
FROM stored_labels
WHERE table_name = 'dim_term'
