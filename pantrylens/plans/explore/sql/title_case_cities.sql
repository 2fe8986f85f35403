-- uses: cleaned_addresses
SELECT address_id, titled_city AS city FROM cleaned_addresses
