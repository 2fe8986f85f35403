-- uses: ordered_events
SELECT event_id, session_id, event_timestamp, term
FROM ordered_events
QUALIFY is_search AND NOT bool_or(is_view) OVER (
    PARTITION BY session_id ORDER BY event_timestamp RANGE BETWEEN CURRENT ROW AND INTERVAL 600 SECOND FOLLOWING
)
