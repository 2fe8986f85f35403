SELECT event_id, session_id, event_timestamp,
    min(event_timestamp) OVER whole AS session_start,
    max(event_timestamp) OVER whole AS session_end
FROM website_activity
WINDOW whole AS (PARTITION BY session_id)
