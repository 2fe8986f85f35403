SELECT * FROM customer_data ORDER BY last_name NULLS LAST, first_name NULLS LAST, customer_id
