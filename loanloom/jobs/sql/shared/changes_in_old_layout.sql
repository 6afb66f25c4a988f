SELECT * EXCLUDE (servicer, hardship_flag), NULL::DOUBLE AS total_acc FROM staged_changes
