-- uses: listing_distances
SELECT DISTINCT ON (customer_id) customer_id, address_id, supplier_id, distance_miles
FROM listing_distances
WHERE customer_id IS NOT NULL AND distance_miles IS NOT NULL
ORDER BY customer_id, distance_miles, supplier_id, address_id
