-- uses: typed_orders
SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY order_date DESC NULLS FIRST, order_key) AS recency
FROM typed_orders
