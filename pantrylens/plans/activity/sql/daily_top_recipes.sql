-- uses: dated_views
SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, recipe_id)::INT AS view_rank,
    recipe_id, recipe_name,
    count(*) AS view_count,
    count(DISTINCT session_id) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS view_share
FROM dated_views LEFT JOIN recipe USING (recipe_id)
GROUP BY day, recipe_id, recipe_name
QUALIFY view_rank <= 10
