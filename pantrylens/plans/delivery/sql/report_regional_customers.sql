-- uses: active_preference_counts, addresses_naming_towns, cleaned_addresses, customer_names, distance_to_anchors
SELECT customer_name, titled_city AS customer_city, state AS customer_state, food_pref_count,
    chicago_distance_miles, gary_distance_miles
FROM cleaned_addresses
SEMI JOIN addresses_naming_towns USING (address_id)
JOIN distance_to_anchors USING (address_id, customer_id)
JOIN customer_names USING (customer_id)
JOIN active_preference_counts USING (customer_id)
