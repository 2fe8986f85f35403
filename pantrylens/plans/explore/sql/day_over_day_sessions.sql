-- uses: daily_unique_sessions
SELECT today.*, today.session_count - yesterday.session_count AS change
FROM daily_unique_sessions today LEFT JOIN daily_unique_sessions yesterday ON today.day = yesterday.day + 1
WHERE today.day IS NOT NULL
