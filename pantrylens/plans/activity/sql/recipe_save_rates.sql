-- uses: typed_events
WITH counted AS (
    SELECT recipe_id, count(*) AS n, count(saved) AS hits
    FROM (SELECT DISTINCT recipe_id, session_id FROM typed_events WHERE is_view)
    LEFT JOIN (
        SELECT DISTINCT recipe_id, session_id, true AS saved FROM typed_events WHERE lower(event) = 'save_recipe'
    ) USING (recipe_id, session_id)
    WHERE recipe_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY recipe_id
)
SELECT recipe_id, n AS viewing_sessions, hits AS saving_sessions, hits / n AS save_rate,
    if(hits = 0, 0, (hits + 1.96 ^ 2 / 2 - 1.96 * sqrt(hits * (n - hits) / n + 1.96 ^ 2 / 4)) / (n + 1.96 ^ 2))
        AS rate_floor
FROM counted
