-- uses: lookup_rows
SELECT DISTINCT city, state, lon, lat, vector FROM lookup_rows WHERE lon IS NOT NULL
