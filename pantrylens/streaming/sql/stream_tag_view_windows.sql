-- uses: carried_tags, dated_views
SELECT time_bucket(INTERVAL 6 HOUR, event_timestamp) - to_hours(hours_back) AS window_start, tag,
    count(*) AS view_count
FROM dated_views JOIN carried_tags USING (recipe_id), range(0, 24, 6) steps (hours_back)
GROUP BY ALL
