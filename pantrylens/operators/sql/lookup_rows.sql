-- Every lookup row with its cleaned place and, if readable, its coordinates and unit vector.
WITH parsed AS (
    SELECT *, regexp_extract(
        geo_location, '(?i)^ *point *\( *(-?\d+(?:\.\d+)?) +(-?\d+(?:\.\d+)?) *\) *$', ['x', 'y']
    ) AS found
    FROM us_cities
), ranged AS (
    SELECT *, try_cast(found.x AS DOUBLE) AS x, try_cast(found.y AS DOUBLE) AS y,
        abs(x) <= 180 AND abs(y) <= 90 AS readable
    FROM parsed
)
SELECT city_name, state_abbr, geo_location,
    upper(trim(city_name, ' ')) AS city,
    upper(trim(state_abbr, ' ')) AS state,
    if(readable, x, NULL) AS lon,
    if(readable, y, NULL) AS lat,
    if(readable, [cos(radians(y)) * cos(radians(x)), cos(radians(y)) * sin(radians(x)), sin(radians(y))], NULL)
        AS vector
FROM ranged
