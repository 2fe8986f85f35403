SELECT address_id, customer_id, customer_city, customer_state FROM customer_address
