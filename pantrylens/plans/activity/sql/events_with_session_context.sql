-- uses: ordered_events
SELECT event_id, session_id, event_no,
    min(event_timestamp) OVER whole AS session_start,
    max(event_timestamp) OVER whole AS session_end,
    count(*) FILTER (is_search) OVER whole AS session_searches,
    count(*) FILTER (is_search) OVER (whole ORDER BY event_no) AS searches_so_far
FROM ordered_events
WINDOW whole AS (PARTITION BY session_id)
