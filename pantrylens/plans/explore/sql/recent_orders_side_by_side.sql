-- uses: orders_numbered_by_recency
SELECT customer_key,
    list(order_key ORDER BY recency)[1] AS order_1_key,
    list(order_key ORDER BY recency)[2] AS order_2_key,
    list(order_key ORDER BY recency)[3] AS order_3_key
FROM orders_numbered_by_recency
GROUP BY customer_key
HAVING count(*) >= 3
