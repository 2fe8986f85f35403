-- uses: typed_orders
SELECT order_key, order_date FROM typed_orders
