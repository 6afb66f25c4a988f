FROM latest_customers_3
