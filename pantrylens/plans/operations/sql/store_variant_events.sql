WITH checked AS (
    SELECT *, if(json_valid(event_details), event_details, NULL) AS payload FROM website_activity
)
SELECT event_id, session_id, event_timestamp,
    if(json_type(payload) NOT IN ('OBJECT', 'ARRAY'), 'scalar', lower(json_type(payload))) AS payload_type,
    json_extract_string(payload, '$.event') AS event,
    json_extract_string(payload, '$.recipe_id') AS recipe_id,
    if(json_type(payload, '$.results') LIKE '%BIGINT', try_cast(json_extract_string(payload, '$.results') AS BIGINT), NULL)
        AS results,
    if(json_type(payload, '$.fatal') = 'BOOLEAN', json_extract_string(payload, '$.fatal') = 'true', NULL) AS fatal,
    if(json_type(payload, '$.previous.recipe_id') = 'VARCHAR', json_extract_string(payload, '$.previous.recipe_id'), NULL)
        AS previous_recipe_id
FROM checked
