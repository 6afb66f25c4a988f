FROM staged_1
