-- uses: typed_deliveries
SELECT event_id, event, recipe_id FROM typed_deliveries WHERE is_view
