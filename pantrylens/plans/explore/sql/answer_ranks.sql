SELECT DISTINCT customer_id, tag_property,
    count(*) OVER (PARTITION BY customer_id, tag_property) AS answer_count,
    rank() OVER (PARTITION BY customer_id ORDER BY tag_property NULLS LAST) AS tag_rank
FROM customer_survey LEFT JOIN recipe_tags USING (tag_id)
WHERE customer_id IS NOT NULL
