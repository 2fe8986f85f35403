-- uses: carried_tags, typed_events, wanted_tags
WITH views AS (
    SELECT * FROM typed_events WHERE is_view
), best AS (
    SELECT customer_id, recipe_id, coalesce(total, 0) AS view_count
    FROM wanted_tags
    JOIN carried_tags USING (tag)
    ANTI JOIN views USING (customer_id, recipe_id)
    LEFT JOIN (SELECT recipe_id, count(*) AS total FROM views GROUP BY ALL) USING (recipe_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY view_count DESC, recipe_id) = 1
)
SELECT * FROM (SELECT DISTINCT customer_id FROM wanted_tags) LEFT JOIN best USING (customer_id)
