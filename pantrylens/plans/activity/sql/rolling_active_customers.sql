-- uses: customer_days
WITH calendar AS (
    SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS day FROM customer_days
)
SELECT day,
    count(DISTINCT customer_id) FILTER (active_on = day) AS active_1d,
    count(DISTINCT customer_id) FILTER (active_on > day - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_28d,
    count(DISTINCT customer_id) FILTER (first_day = day) AS new_customers
FROM calendar LEFT JOIN customer_days ON active_on BETWEEN day - 27 AND day
GROUP BY day
