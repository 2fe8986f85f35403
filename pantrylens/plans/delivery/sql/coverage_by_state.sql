-- uses: cleaned_addresses, listing_distances, lookup_points
SELECT ['city', 'state', NULL, 'all'][grouping(state, city) + 1] AS level, state, city,
    count(*) AS address_count,
    count(*) FILTER (miles <= 25) AS within_25,
    count(*) FILTER (miles <= 100) AS within_100,
    address_count - within_100 AS beyond_100
FROM cleaned_addresses
SEMI JOIN lookup_points USING (city, state)
LEFT JOIN (SELECT address_id, min(distance_miles) AS miles FROM listing_distances GROUP BY ALL) USING (address_id)
GROUP BY ROLLUP (state, city)
