-- uses: typed_events
SELECT * FROM typed_events WHERE is_view AND day IS NOT NULL AND recipe_id IS NOT NULL
