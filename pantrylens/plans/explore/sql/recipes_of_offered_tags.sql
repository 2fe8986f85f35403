SELECT tag_id, recipe_id
FROM recipe_tags
LEFT JOIN (SELECT recipe_id, [trim(entry, ' ') FOR entry IN tag_list] AS entries FROM recipe)
    ON list_contains(entries, nullif(trim(tag_property, ' '), ''))
