SELECT event_timestamp::DATE AS day, count(DISTINCT session_id) AS session_count FROM website_activity GROUP BY ALL
