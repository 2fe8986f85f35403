-- uses: ordered_events
WITH followed AS (
    SELECT *, lead(is_view) OVER (PARTITION BY session_id ORDER BY event_no) AS view_follows
    FROM ordered_events
    WHERE is_search OR is_view
)
SELECT term, count(*) AS search_count,
    count(*) FILTER (view_follows) AS viewed,
    count(*) FILTER (NOT view_follows) AS searched_again,
    count(*) FILTER (view_follows IS NULL) AS abandoned
FROM followed
WHERE is_search AND term <> ''
GROUP BY term
