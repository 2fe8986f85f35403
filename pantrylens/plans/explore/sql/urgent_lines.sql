-- uses: priced_lines, typed_orders
SELECT * EXCLUDE (priority) FROM typed_orders JOIN priced_lines USING (order_key) WHERE priority = '1-URGENT'
