-- uses: cleaned_addresses, lookup_rows
SELECT city, state, address_id, customer_id, lon, lat FROM cleaned_addresses LEFT JOIN lookup_rows USING (city, state)
