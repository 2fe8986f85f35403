-- uses: typed_deliveries
SELECT event_id, session_id, count(*) FILTER (is_view) OVER (PARTITION BY session_id) AS weight
FROM typed_deliveries
WHERE session_id IS NOT NULL
QUALIFY weight > 0
