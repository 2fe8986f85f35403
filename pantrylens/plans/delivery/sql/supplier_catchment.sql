-- uses: ranked_suppliers
SELECT supplier_id, supplier_name,
    count(customer_id) AS customer_count,
    avg(distance_miles) AS avg_miles,
    median(distance_miles::DOUBLE) AS median_miles,
    max(distance_miles) AS max_miles
FROM supplier_info LEFT JOIN (SELECT * FROM ranked_suppliers WHERE supplier_rank = 1) USING (supplier_id)
GROUP BY ALL
