-- uses: lookup_rows
SELECT DISTINCT upper(city_name) AS listed_city, upper(state_abbr) AS listed_state, geo_location,
    city, state, lon, lat, vector
FROM lookup_rows
