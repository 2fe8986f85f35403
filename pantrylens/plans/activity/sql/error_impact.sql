-- uses: ordered_events
WITH placed AS (
    SELECT *, event_no = max(event_no) OVER (PARTITION BY session_id) AS is_last FROM ordered_events
)
SELECT json_extract_string(payload, '$.message') AS message, count(*) AS error_count,
    count(DISTINCT session_id) AS session_count, count(*) FILTER (is_last) AS ended_sessions,
    ended_sessions / session_count AS end_rate
FROM placed
WHERE lower(event) = 'error'
GROUP BY 1
