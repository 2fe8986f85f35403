SELECT customer_id, trim(email, ' ') AS email FROM customer_data
