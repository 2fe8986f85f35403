-- uses: listing_distances
SELECT DISTINCT address_id, supplier_id, distance_miles
FROM listing_distances
QUALIFY rank() OVER (PARTITION BY address_id ORDER BY distance_miles NULLS LAST) = 1
