-- uses: address_points, neighbouring_homes
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT lon, lat, home_lon, home_lat FROM neighbouring_homes WHERE miles <= 10
), reached AS (
    SELECT lon, lat, lon AS to_lon, lat AS to_lat FROM address_points
    UNION
    SELECT reached.lon, reached.lat, home_lon, home_lat
    FROM reached JOIN links ON links.lon = to_lon AND links.lat = to_lat
), zoned AS (
    SELECT lon, lat, min([to_lon, to_lat]) AS corner, count(*) AS zone_points FROM reached GROUP BY ALL
)
SELECT DISTINCT lon, lat, corner[1] AS zone_lon, corner[2] AS zone_lat, zone_points,
    count(DISTINCT address_id) OVER (PARTITION BY corner) AS zone_addresses
FROM zoned JOIN address_points USING (lon, lat)
