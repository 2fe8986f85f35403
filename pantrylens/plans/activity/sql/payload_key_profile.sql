-- uses: typed_events
SELECT lower(event) AS event, field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type) END AS json_type,
    count(*) AS event_count, min(day) AS first_day, max(day) AS last_day
FROM typed_events, json_each(payload) field
GROUP BY ALL
