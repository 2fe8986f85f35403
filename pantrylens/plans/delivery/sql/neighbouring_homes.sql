-- Every point of the lookup with the addresses less than half a degree of latitude (34 miles) away.
-- uses: cleaned_addresses, lookup_points
SELECT point.lon, point.lat, home.lon AS home_lon, home.lat AS home_lat, customer_id,
    round(0.000621371 * 6371008.8 * 2 * asin(list_distance(point.vector, home.vector) / 2), 2) AS miles
FROM (SELECT DISTINCT lon, lat, vector FROM lookup_points) point
JOIN (SELECT * FROM cleaned_addresses JOIN lookup_points USING (city, state)) home
    ON home.lat BETWEEN point.lat - 0.5 AND point.lat + 0.5
