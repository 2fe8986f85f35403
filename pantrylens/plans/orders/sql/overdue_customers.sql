-- uses: typed_orders
WITH histories AS (
    SELECT customer_key, list(DISTINCT order_date ORDER BY order_date) AS dates
    FROM typed_orders
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key
)
SELECT customer_key,
    len(dates) AS order_days,
    list_median([(dates[i + 1] - dates[i])::DOUBLE FOR i IN range(1, len(dates))]) AS usual_pause_days,
    dates[-1] AS last_order_date,
    (today - dates[-1])::INT AS silent_days
FROM histories, (SELECT max(order_date) AS today FROM typed_orders)
WHERE order_days >= 4 AND silent_days > 3 * usual_pause_days
