SELECT event_id, event_timestamp::DATE AS day FROM website_activity
