-- uses: carried_tags, wanted_tags
WITH preferred AS (
    SELECT * FROM wanted_tags QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY tag) <= 3
), best AS (
    SELECT customer_id, recipe_id, recipe_name, count(*) AS matched
    FROM preferred JOIN carried_tags USING (tag)
    GROUP BY customer_id, recipe_id, recipe_name
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY matched DESC, recipe_name NULLS LAST, recipe_id
    ) = 1
)
SELECT customer_id, preference_count, recipe_id, recipe_name, coalesce(matched, 0)::INT AS matched_count
FROM (SELECT customer_id, count(*)::INT AS preference_count FROM preferred GROUP BY ALL)
LEFT JOIN best USING (customer_id)
