-- uses: ordered_events
WITH sessions AS (
    SELECT session_id, event_timestamp AS began_at, event_id AS began_id,
        coalesce(nullif(lower(trim(json_extract_string(payload, '$.referrer'), ' ')), ''), '(none)') AS referrer
    FROM ordered_events
    WHERE event_no = 1
), touches AS (
    SELECT DISTINCT save.event_id, save.day, sessions.*
    FROM ordered_events save
    JOIN ordered_events seen USING (customer_id)
    JOIN sessions ON sessions.session_id = seen.session_id
    WHERE lower(save.event) = 'save_recipe' AND (seen.session_id = save.session_id OR (
        (seen.event_timestamp, seen.event_id) < (save.event_timestamp, save.event_id)
        AND began_at >= save.event_timestamp - INTERVAL 720 HOUR))
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY began_at, began_id) AS turn,
        count(*) OVER (PARTITION BY event_id) AS turns
    FROM touches
)
SELECT day, referrer, count(*) FILTER (turn = 1) AS first_touch_saves,
    count(*) FILTER (turn = turns) AS last_touch_saves, sum(1 / turns) AS shared_saves
FROM ordered
GROUP BY ALL
