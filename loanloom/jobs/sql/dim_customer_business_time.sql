FROM customer_periods
