SELECT customer_id, format('{} {}', first_name, last_name) AS customer_name FROM customer_data
