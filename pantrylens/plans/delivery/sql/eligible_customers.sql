-- uses: cleaned_addresses, lookup_listings
SELECT customer_id, first_name, last_name, email, address_id, city, state
FROM customer_data
JOIN cleaned_addresses USING (customer_id)
JOIN (SELECT DISTINCT listed_city, listed_state, city, state FROM lookup_listings) USING (city, state)
