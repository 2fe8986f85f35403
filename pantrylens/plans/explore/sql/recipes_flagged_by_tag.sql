-- uses: carried_tags
SELECT recipe_id, recipe_id IN (SELECT recipe_id FROM carried_tags WHERE tag = 'onion') AS has_tag FROM recipe
