SELECT session_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    date_diff('second', session_start, session_end) AS duration_seconds
FROM website_activity
WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY session_id
