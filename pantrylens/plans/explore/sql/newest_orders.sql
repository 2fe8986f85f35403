-- uses: typed_orders
SELECT * FROM typed_orders ORDER BY order_date DESC NULLS FIRST, order_key LIMIT 100
