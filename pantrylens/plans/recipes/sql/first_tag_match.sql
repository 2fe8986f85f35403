-- uses: first_recipes, ranked_preferences
SELECT customer_id, pref_1, recipe_name FROM ranked_preferences LEFT JOIN first_recipes USING (pref_1)
