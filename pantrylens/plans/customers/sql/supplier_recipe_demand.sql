-- uses: report_nearest_supplier, report_recipe_suggestion
WITH served AS (
    SELECT customer_id, distance_miles, min(supplier_id) AS supplier_id
    FROM report_nearest_supplier
    WHERE distance_miles IS NOT NULL
    GROUP BY ALL
)
SELECT supplier_id, recipe_name, count(*) AS customer_count, sum(distance_miles)::DECIMAL(20, 2) AS total_miles
FROM served JOIN report_recipe_suggestion USING (customer_id)
GROUP BY ALL
