-- uses: listing_distances
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY min(distance_miles), supplier_id)::INT AS supplier_rank,
    supplier_id,
    min(distance_miles) AS distance_miles
FROM listing_distances
WHERE customer_id IS NOT NULL AND distance_miles IS NOT NULL
GROUP BY customer_id, supplier_id
