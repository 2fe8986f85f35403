-- uses: cleaned_addresses, lookup_points
SELECT address_id, lon, lat FROM cleaned_addresses JOIN lookup_points USING (city, state)
