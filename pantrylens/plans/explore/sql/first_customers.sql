SELECT * FROM customer_data ORDER BY customer_id LIMIT 100
