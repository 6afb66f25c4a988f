WITH last_rows AS (FROM stored_staging_3 QUALIFY rank() OVER (PARTITION BY loan_id ORDER BY last_updated DESC) = 1)
FROM offered_base_3 ANTI JOIN (FROM last_rows WHERE is_deleted) USING (loan_id)
