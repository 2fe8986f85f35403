SELECT recipe_name,
    [trim(entry, ' ') FOR entry IN list_sort(flatten(list(tag_list))) IF entry IS NOT NULL] AS sorted_tags
FROM recipe
WHERE len(tag_list) > 0
GROUP BY recipe_name
