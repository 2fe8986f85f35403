-- uses: listing_distances
SELECT customer_id, address_id, supplier_id, supplier_name, distance_miles
FROM listing_distances
WHERE customer_id IS NOT NULL
QUALIFY distance_miles IS NOT DISTINCT FROM min(distance_miles) OVER (PARTITION BY customer_id)
