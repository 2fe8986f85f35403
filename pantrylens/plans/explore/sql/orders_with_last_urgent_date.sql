-- uses: typed_orders
SELECT *, max(order_date) FILTER (priority = '1-URGENT') OVER (PARTITION BY customer_key) AS last_urgent_date
FROM typed_orders
