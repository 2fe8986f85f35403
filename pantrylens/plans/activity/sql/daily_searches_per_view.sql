-- uses: typed_deliveries
WITH viewing AS (
    SELECT session_id, count(*) FILTER (is_view) AS views, count(DISTINCT event_id) FILTER (is_search) AS searches
    FROM typed_deliveries
    GROUP BY session_id
    HAVING views > 0
)
SELECT day, sum(views * searches) / sum(views) AS avg_search_count
FROM typed_deliveries JOIN viewing USING (session_id)
WHERE day IS NOT NULL
GROUP BY day
