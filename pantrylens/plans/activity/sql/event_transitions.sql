-- uses: ordered_events
WITH moves AS (
    SELECT coalesce(lower(event), '(unknown)') AS from_event,
        lead(from_event, 1, '(exit)') OVER in_order AS to_event,
        date_diff('second', event_timestamp, lead(event_timestamp) OVER in_order) AS waited
    FROM ordered_events
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_no)
)
SELECT from_event, to_event, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share,
    avg(waited) AS avg_seconds
FROM moves
GROUP BY from_event, to_event
