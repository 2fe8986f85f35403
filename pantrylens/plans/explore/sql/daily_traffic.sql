-- uses: daily_session_duration, daily_top_item, daily_unique_sessions
SELECT *
FROM daily_unique_sessions LEFT JOIN daily_session_duration USING (day) LEFT JOIN daily_top_item USING (day)
