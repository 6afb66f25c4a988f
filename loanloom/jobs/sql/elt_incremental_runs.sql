FROM table_loads
