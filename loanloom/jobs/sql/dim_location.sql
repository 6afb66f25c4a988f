SELECT md5(label) AS location_sk, label AS address_state, valid_from, valid_to, is_current
FROM stored_labels
WHERE table_name = 'dim_location'
