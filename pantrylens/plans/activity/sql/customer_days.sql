SELECT DISTINCT customer_id, event_timestamp::DATE AS active_on,
    min(active_on) OVER (PARTITION BY customer_id) AS first_day
FROM website_activity
WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
