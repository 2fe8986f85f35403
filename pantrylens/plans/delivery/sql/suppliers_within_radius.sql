-- uses: ranked_suppliers
SELECT customer_id, supplier_id, distance_miles FROM ranked_suppliers WHERE distance_miles <= 50
