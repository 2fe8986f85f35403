-- uses: lookup_points, neighbouring_homes
SELECT lon, lat, count(DISTINCT customer_id) AS customer_count
FROM lookup_points LEFT JOIN (SELECT * FROM neighbouring_homes WHERE miles <= 25) USING (lon, lat)
GROUP BY ALL
