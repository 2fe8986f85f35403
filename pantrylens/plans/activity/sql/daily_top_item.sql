-- uses: views_per_day_and_recipe
SELECT DISTINCT ON (day) * FROM views_per_day_and_recipe ORDER BY day, view_count DESC, recipe_id
