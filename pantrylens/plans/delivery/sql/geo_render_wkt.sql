-- uses: lookup_rows
SELECT city_name, state_abbr, lon, lat,
    'POINT(' || lon::VARCHAR::DECIMAL(9, 6) || ' ' || lat::VARCHAR::DECIMAL(9, 6) || ')' AS wkt
FROM lookup_rows
