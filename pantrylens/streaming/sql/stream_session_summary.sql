-- uses: session_summary
SELECT * EXCLUDE (recipe_count, entry_event, exit_event, customer_id) FROM session_summary
