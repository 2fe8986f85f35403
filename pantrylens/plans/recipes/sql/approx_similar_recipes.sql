-- uses: recipe_similarities
SELECT * EXCLUDE (shared_tags) FROM recipe_similarities WHERE similarity >= 0.6
