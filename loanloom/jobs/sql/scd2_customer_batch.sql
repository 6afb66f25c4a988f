FROM changed_customers_2
