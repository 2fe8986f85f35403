-- uses: dated_views
WITH calendar AS (
    SELECT unnest(generate_series(min(day) + 13, max(day), INTERVAL 1 DAY))::DATE AS day FROM dated_views
), gains AS (
    SELECT calendar.day, recipe_id,
        count(*) FILTER (seen.day > calendar.day - 7) AS recent_views,
        count(*) - recent_views AS earlier_views,
        recent_views - earlier_views AS gain
    FROM calendar JOIN dated_views seen ON seen.day BETWEEN calendar.day - 13 AND calendar.day
    GROUP BY calendar.day, recipe_id
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY gain DESC, recipe_id)::INT AS trend_rank, * EXCLUDE (day)
FROM gains
WHERE gain > 0
QUALIFY trend_rank <= 5
