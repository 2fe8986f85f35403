-- uses: cleaned_addresses
SELECT * EXCLUDE (titled_city) FROM cleaned_addresses WHERE state IN ('KY', 'CA', 'TX')
