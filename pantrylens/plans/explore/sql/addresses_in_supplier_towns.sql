-- uses: cleaned_addresses, cleaned_suppliers
SELECT city, state, address_id, customer_id, count(*) AS supplier_count
FROM cleaned_addresses JOIN cleaned_suppliers USING (city, state)
GROUP BY ALL
