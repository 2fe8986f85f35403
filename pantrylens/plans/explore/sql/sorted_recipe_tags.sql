-- uses: recipe_tag_entries
SELECT recipe_id, coalesce(list(trim(entry, ' ') ORDER BY entry) FILTER (entry IS NOT NULL), []) AS sorted_tags
FROM recipe_tag_entries
GROUP BY recipe_id
