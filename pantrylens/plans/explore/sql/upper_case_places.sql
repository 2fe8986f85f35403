SELECT address_id, upper(customer_city) AS city, upper(customer_state) AS state FROM customer_address
