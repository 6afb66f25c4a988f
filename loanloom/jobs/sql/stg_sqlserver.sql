FROM database_1
