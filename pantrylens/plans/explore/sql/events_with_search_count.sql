-- uses: typed_deliveries
SELECT DISTINCT event_id, session_id,
    count(DISTINCT event_id) FILTER (is_search) OVER (PARTITION BY session_id) AS search_count
FROM typed_deliveries
