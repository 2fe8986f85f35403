-- uses: typed_deliveries
SELECT event_id, session_id, if(is_search, event_id, NULL) AS search_id FROM typed_deliveries
