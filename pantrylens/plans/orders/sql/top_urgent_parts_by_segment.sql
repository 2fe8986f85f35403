-- uses: priced_lines, typed_orders
SELECT upper(c_mktsegment) AS segment, year(order_date)::INT AS order_year,
    row_number() OVER (PARTITION BY segment, order_year ORDER BY sum(price) DESC, part_key)::INT AS part_rank,
    part_key,
    sum(price)::DECIMAL(20, 2) AS total_spent,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    count(DISTINCT customer_key) AS customer_count
FROM priced_lines JOIN typed_orders USING (order_key) JOIN customer ON c_custkey = customer_key
WHERE priority = '1-URGENT'
    AND segment IS NOT NULL AND order_year IS NOT NULL AND part_key IS NOT NULL AND price IS NOT NULL
GROUP BY segment, order_year, part_key
QUALIFY part_rank <= 10
