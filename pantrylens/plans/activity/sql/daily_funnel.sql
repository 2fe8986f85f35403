-- uses: ordered_events
WITH steps AS (
    SELECT min(day) AS day,
        min(event_no) FILTER (is_search) AS first_search,
        list(event_no) FILTER (is_view) AS views,
        max(event_no) FILTER (lower(event) = 'save_recipe') AS last_save
    FROM ordered_events
    GROUP BY session_id
), followed AS (
    SELECT *, list_min([step FOR step IN views IF step > first_search]) AS next_view FROM steps
)
SELECT day, count(*) AS session_count, count(first_search) AS searched, count(next_view) AS viewed,
    count(*) FILTER (last_save > next_view) AS saved
FROM followed
GROUP BY day
