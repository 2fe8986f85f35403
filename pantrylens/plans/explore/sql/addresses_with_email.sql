SELECT customer_address.*, email FROM customer_address JOIN customer_data USING (customer_id)
