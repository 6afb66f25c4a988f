FROM stored_base_3
