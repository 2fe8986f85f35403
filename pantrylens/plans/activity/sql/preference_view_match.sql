-- uses: carried_tags, dated_views, wanted_tags
WITH flagged AS (
    SELECT day, EXISTS (
        SELECT 1 FROM wanted_tags JOIN carried_tags USING (tag)
        WHERE wanted_tags.customer_id = seen.customer_id AND carried_tags.recipe_id = seen.recipe_id
    ) AS fits
    FROM dated_views seen SEMI JOIN wanted_tags USING (customer_id) SEMI JOIN recipe USING (recipe_id)
)
SELECT day, count(*) AS view_count, count(*) FILTER (fits) AS matching_views,
    matching_views / view_count AS match_rate
FROM flagged
GROUP BY day
