-- uses: ordered_events
WITH sized AS (
    SELECT *, count(*) OVER (
        PARTITION BY session_id ORDER BY epoch_us(event_timestamp) RANGE 59999999 PRECEDING
    ) AS size
    FROM ordered_events
)
SELECT session_id, max(size) AS peak_events,
    first(event_timestamp ORDER BY size DESC, event_timestamp) AS peak_at,
    count(*) AS event_count
FROM sized
GROUP BY session_id
HAVING peak_events >= 20
