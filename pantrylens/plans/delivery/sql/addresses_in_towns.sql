-- uses: addresses_naming_towns, cleaned_addresses, lookup_rows
SELECT address_id, customer_id, titled_city AS city, state, lon, lat
FROM cleaned_addresses SEMI JOIN addresses_naming_towns USING (address_id) JOIN lookup_rows USING (city, state)
