-- uses: cleaned_addresses, lookup_listings
SELECT address_id, customer_id, city, state, lon, lat
FROM cleaned_addresses JOIN lookup_listings USING (city, state)
