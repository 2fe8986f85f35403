-- uses: ordered_events
WITH paused AS (
    SELECT *, epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER in_order) AS pause
    FROM ordered_events
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_no)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800e6) OVER (PARTITION BY session_id ORDER BY event_no) AS visit_no
    FROM paused
)
SELECT session_id, visit_no, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
    count(*) AS event_count, count(*) FILTER (is_view) AS view_count
FROM numbered
GROUP BY ALL
