SELECT DISTINCT customer_id, trim(tag_property, ' ') AS tag
FROM customer_survey JOIN recipe_tags USING (tag_id)
WHERE is_active AND customer_id IS NOT NULL AND tag <> ''
