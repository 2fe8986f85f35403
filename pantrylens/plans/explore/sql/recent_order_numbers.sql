-- uses: orders_numbered_by_recency
SELECT customer_key, string_agg(order_key, ', ' ORDER BY recency) AS order_numbers
FROM orders_numbered_by_recency
WHERE recency <= 3
GROUP BY ALL
