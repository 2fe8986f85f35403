-- uses: ordered_events
WITH lead_in AS (
    SELECT * FROM ordered_events QUALIFY event_no <= min(event_no) FILTER (is_view) OVER (PARTITION BY session_id)
), per_session AS (
    SELECT max(event_timestamp)::DATE AS day, count(*) FILTER (is_search) AS searches,
        date_diff('second', min(event_timestamp), max(event_timestamp)) AS waited
    FROM lead_in
    GROUP BY session_id
)
SELECT day, count(*) AS session_count, avg(searches) AS avg_searches, median(waited::DOUBLE) AS median_seconds
FROM per_session
GROUP BY day
