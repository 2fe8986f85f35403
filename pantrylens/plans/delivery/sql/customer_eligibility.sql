-- uses: cleaned_addresses, lookup_rows
SELECT customer_id,
    count(address_id) AS address_count,
    count(known) AS known_address_count,
    CASE WHEN address_count = 0 THEN 'no_address' WHEN known_address_count > 0 THEN 'eligible'
        ELSE 'unknown_place' END AS status
FROM customer_data
LEFT JOIN cleaned_addresses USING (customer_id)
LEFT JOIN (SELECT DISTINCT city, state, true AS known FROM lookup_rows) USING (city, state)
GROUP BY customer_id
