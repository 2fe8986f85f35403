-- uses: carried_tags, wanted_tags
SELECT tag, count(customer_id) AS customer_count, count(recipe_id) AS recipe_count,
    min(recipe_name) AS first_recipe_name,
    customer_count / nullif(recipe_count, 0) AS customers_per_recipe
FROM (SELECT * FROM wanted_tags UNION ALL BY NAME SELECT * FROM carried_tags)
GROUP BY tag
