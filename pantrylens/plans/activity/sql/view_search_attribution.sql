-- uses: ordered_events
SELECT seen.event_id, seen.session_id, seen.recipe_id, sought.event_id AS search_event_id, sought.term,
    date_diff('second', sought.event_timestamp, seen.event_timestamp) AS seconds_after
FROM (SELECT * FROM ordered_events WHERE is_view) seen
ASOF LEFT JOIN (SELECT * FROM ordered_events WHERE is_search) sought
    ON seen.session_id = sought.session_id AND seen.event_no > sought.event_no
