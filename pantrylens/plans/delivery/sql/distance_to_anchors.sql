-- uses: cleaned_addresses, lookup_rows
SELECT address_id, customer_id,
    round(6371008.8 * 2 * asin(list_distance(home.vector, hub_1.vector) / 2) / 1609)::BIGINT
        AS chicago_distance_miles,
    round(6371008.8 * 2 * asin(list_distance(home.vector, hub_2.vector) / 2) / 1609)::BIGINT
        AS gary_distance_miles
FROM cleaned_addresses
JOIN lookup_rows home USING (city, state)
JOIN lookup_rows hub_1 ON hub_1.city = 'CHICAGO' AND hub_1.state = 'IL'
JOIN lookup_rows hub_2 ON hub_2.city = 'GARY' AND hub_2.state = 'IN'
