FROM stored_customers_3
