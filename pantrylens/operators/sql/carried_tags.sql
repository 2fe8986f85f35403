SELECT DISTINCT recipe_id, recipe_name, trim(entry, ' ') AS tag
FROM (SELECT recipe_id, recipe_name, unnest(tag_list) AS entry FROM recipe)
WHERE tag <> ''
