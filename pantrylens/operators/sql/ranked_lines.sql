-- uses: priced_lines, typed_orders
SELECT *, row_number() OVER (
    PARTITION BY customer_key, priority
    ORDER BY price DESC NULLS FIRST, order_key, part_key NULLS LAST, quantity NULLS LAST
)::INT AS price_rank
FROM typed_orders JOIN priced_lines USING (order_key)
