-- uses: nearest_suppliers_by_address
SELECT * EXCLUDE (address_id) FROM customer_data JOIN nearest_suppliers_by_address USING (customer_id)
