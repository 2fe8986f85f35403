-- uses: priced_lines, typed_orders
WITH spend AS (
    SELECT c_custkey AS customer_key, upper(c_mktsegment) AS segment,
        count(DISTINCT order_key) FILTER (priority = '1-URGENT') AS urgent_orders,
        max(order_date) FILTER (priority = '1-URGENT') AS last_urgent_date,
        coalesce(sum(price) FILTER (priority = '1-URGENT'), 0)::DECIMAL(20, 2) AS urgent_spent,
        coalesce(sum(price), 0)::DECIMAL(20, 2) AS total_spent
    FROM customer
    LEFT JOIN typed_orders ON typed_orders.customer_key = c_custkey
    LEFT JOIN priced_lines USING (order_key)
    GROUP BY c_custkey, c_mktsegment
)
SELECT *,
    urgent_spent::DOUBLE / nullif(total_spent, 0)::DOUBLE AS urgent_share,
    rank() OVER (PARTITION BY segment ORDER BY urgent_spent DESC) AS segment_rank
FROM spend
