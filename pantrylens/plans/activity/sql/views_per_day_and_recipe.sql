-- uses: typed_deliveries
SELECT day, recipe_id, count(recipe_id) AS view_count FROM typed_deliveries WHERE is_view GROUP BY ALL
