SELECT recipe_id, unnest(tag_list) AS entry FROM recipe
