FROM stored_staging_3
