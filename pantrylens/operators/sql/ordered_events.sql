-- uses: typed_events
SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS event_no
FROM typed_events
WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
