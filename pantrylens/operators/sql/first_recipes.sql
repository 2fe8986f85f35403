SELECT trim(entry, ' ') AS pref_1, min(recipe_name) AS recipe_name
FROM (SELECT recipe_name, unnest(tag_list) AS entry FROM recipe)
GROUP BY ALL
