-- uses: ranked_suppliers
SELECT serving.supplier_id, fallback.supplier_id AS fallback_supplier_id,
    count(*) AS customer_count,
    sum(fallback.distance_miles - serving.distance_miles)::DECIMAL(20, 2) AS extra_miles
FROM (SELECT * FROM ranked_suppliers WHERE supplier_rank = 1) serving
LEFT JOIN (SELECT * FROM ranked_suppliers WHERE supplier_rank = 2) fallback USING (customer_id)
GROUP BY ALL
