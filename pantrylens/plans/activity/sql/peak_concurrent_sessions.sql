-- A peak begins when a session starts or at midnight.
-- uses: session_lengths
WITH by_day AS (
    SELECT *, unnest(generate_series(session_start::DATE, session_end::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM session_lengths
)
SELECT DISTINCT ON (day) day, count(*) AS peak_sessions, peak_at
FROM (SELECT DISTINCT day, greatest(session_start, day::TIMESTAMP) AS peak_at FROM by_day)
JOIN by_day USING (day)
WHERE peak_at BETWEEN session_start AND session_end
GROUP BY day, peak_at
ORDER BY day, peak_sessions DESC, peak_at
