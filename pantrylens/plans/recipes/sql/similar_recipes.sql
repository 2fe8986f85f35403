-- uses: recipe_similarities
SELECT * FROM recipe_similarities WHERE similarity >= 0.8
