-- uses: cleaned_addresses, lookup_points
SELECT city, state, count(*) AS lookup_rows,
    count(DISTINCT (lon, lat)) FILTER (lon IS NOT NULL) AS point_count,
    (
        SELECT round(0.000621371 * 6371008.8 * 2 * asin(max(list_distance(a.vector, b.vector)) / 2), 2)
        FROM lookup_points a JOIN lookup_points b USING (city, state)
        WHERE a.city = place.city AND a.state = place.state
    )::DECIMAL(7, 2) AS spread_miles,
    (SELECT count(*) FROM cleaned_addresses a WHERE a.city = place.city AND a.state = place.state) AS address_count
FROM lookup_rows place
WHERE city IS NOT NULL AND state IS NOT NULL
GROUP BY city, state
HAVING count(*) > 1
