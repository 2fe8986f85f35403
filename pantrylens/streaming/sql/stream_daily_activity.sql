-- uses: daily_top_item, daily_unique_sessions
SELECT day, session_count, recipe_id, coalesce(view_count, 0) AS recipe_views
FROM daily_unique_sessions LEFT JOIN daily_top_item USING (day)
WHERE day IS NOT NULL
