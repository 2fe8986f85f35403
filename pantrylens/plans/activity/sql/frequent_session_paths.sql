-- uses: ordered_events
WITH RECURSIVE steps AS (
    SELECT session_id, event_no,
        CASE
            WHEN is_view THEN 'view_recipe'
            WHEN lower(event) = 'pageview' THEN coalesce('pageview:' || (payload ->> 'page'), 'pageview')
            ELSE lower(event)
        END AS step
    FROM ordered_events
    WHERE event IS NOT NULL
), followers AS (
    SELECT []::VARCHAR[] AS path, session_id, count(*) OVER () AS sessions, 0::BIGINT AS reached
    FROM steps
    GROUP BY session_id
    UNION ALL
    SELECT list_append(path, step), session_id, sessions, min(event_no)
    FROM followers JOIN steps USING (session_id)
    WHERE event_no > reached
    GROUP BY path, step, session_id, sessions
    QUALIFY count(*) OVER (PARTITION BY path, step) >= greatest(20, sessions / 50)
)
SELECT path, len(path)::INT AS path_length, count(*) AS session_count, count(*) / sessions AS support
FROM followers
WHERE len(path) > 0
GROUP BY path, sessions
