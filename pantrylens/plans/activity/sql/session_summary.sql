-- uses: ordered_events
SELECT session_id,
    min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end,
    date_diff('second', session_start, session_end) AS duration_seconds,
    count(*) AS event_count,
    count(*) FILTER (is_search) AS search_count,
    count(*) FILTER (is_view) AS view_count,
    count(DISTINCT recipe_id) FILTER (is_view) AS recipe_count,
    first(lower(event) ORDER BY event_no) AS entry_event,
    last(lower(event) ORDER BY event_no) AS exit_event,
    last(customer_id ORDER BY event_no) FILTER (customer_id IS NOT NULL) AS customer_id
FROM ordered_events
GROUP BY session_id
