-- uses: ordered_events
WITH per_session AS (
    SELECT first(lower(trim(payload ->> 'referrer', ' ')) ORDER BY event_no) AS referrer,
        first(lower(trim(payload ->> 'device', ' ')) ORDER BY event_no) AS device,
        count(*) = 1 AS has_bounced,
        bool_or(is_view) AS has_viewed,
        bool_or(lower(event) = 'save_recipe') AS has_saved
    FROM ordered_events
    GROUP BY session_id
)
SELECT referrer, device, count(*) AS session_count,
    count(*) FILTER (has_bounced) AS bounced,
    count(*) FILTER (has_viewed) AS viewed,
    count(*) FILTER (has_saved) AS saved
FROM per_session
GROUP BY ALL
