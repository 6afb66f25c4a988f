FROM rebuilt_customers_1
