-- uses: cleaned_addresses
SELECT * EXCLUDE (titled_city) FROM cleaned_addresses WHERE city = 'CHICAGO' AND state = 'IL'
