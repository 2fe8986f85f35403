-- Every listing of every address against every listing of every supplier.
-- uses: cleaned_addresses, cleaned_suppliers, lookup_listings
SELECT a.address_id, a.customer_id, s.supplier_id, s.supplier_name,
    round(0.000621371 * 6371008.8 * 2 * asin(list_distance(a.vector, s.vector) / 2), 2)::DECIMAL(7, 2)
        AS distance_miles
FROM (SELECT * FROM cleaned_addresses JOIN lookup_listings USING (city, state)) a,
    (SELECT * FROM cleaned_suppliers JOIN lookup_listings USING (city, state)) s
