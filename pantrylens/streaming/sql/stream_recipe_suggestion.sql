-- uses: first_recipes, ranked_preferences
SELECT * EXCLUDE (food_pref_count) FROM ranked_preferences LEFT JOIN first_recipes USING (pref_1)
