SELECT first_seen::DATE AS day, avg(date_diff('second', first_seen, last_seen)) AS avg_session_duration
FROM (
    SELECT min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
    FROM website_activity
    GROUP BY session_id
)
WHERE first_seen IS NOT NULL
GROUP BY ALL
