-- uses: cleaned_addresses
SELECT DISTINCT ON (state) city, state, count(*) AS address_count
FROM cleaned_addresses
WHERE city IS NOT NULL AND state IS NOT NULL
GROUP BY city, state
ORDER BY state, address_count DESC, city
