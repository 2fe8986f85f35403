-- uses: typed_deliveries
SELECT event_id, session_id, event_timestamp, day, event, recipe_id FROM typed_deliveries
