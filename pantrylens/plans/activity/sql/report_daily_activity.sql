-- uses: daily_searches_per_view, daily_session_duration, daily_top_item, daily_unique_sessions
SELECT day, if(day IS NULL, NULL, session_count) AS session_count, avg_session_duration, avg_search_count, recipe_id
FROM daily_unique_sessions
LEFT JOIN daily_session_duration USING (day)
LEFT JOIN daily_searches_per_view USING (day)
LEFT JOIN daily_top_item USING (day)
