-- uses: cleaned_addresses, lookup_rows
SELECT address_id, round(6371008.8 * 2 * asin(list_distance(home.vector, hub.vector) / 2), 2) AS metres
FROM cleaned_addresses
JOIN lookup_rows home USING (city, state)
JOIN lookup_rows hub ON hub.city = 'CHICAGO' AND hub.state = 'IL'
