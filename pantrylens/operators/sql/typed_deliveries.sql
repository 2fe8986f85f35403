-- Every row of the event log with its payload fields.
WITH checked AS (
    SELECT *, if(json_valid(event_details) AND regexp_matches(event_details, '^\s*\{'), event_details, NULL)
        AS payload
    FROM website_activity
)
SELECT event_id, session_id, customer_id, event_timestamp, payload,
    event_timestamp::DATE AS day,
    json_extract_string(payload, '$.event') AS event,
    json_extract_string(payload, '$.recipe_id') AS recipe_id,
    lower(trim(json_extract_string(payload, '$.query'), ' ')) AS term,
    coalesce(regexp_full_match(lower(event), '(?s)view.recipe'), false) AS is_view,
    coalesce(lower(event) = 'search', false) AS is_search
FROM checked
