-- uses: typed_events
SELECT event_id, session_id, customer_id, event_timestamp, recipe_id, recipe_name
FROM typed_events LEFT JOIN recipe USING (recipe_id)
WHERE is_view
