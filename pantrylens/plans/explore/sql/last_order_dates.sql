-- uses: typed_orders
SELECT customer_key, max(order_date) AS last_order_date FROM typed_orders GROUP BY ALL
