-- uses: top_line_items
SELECT customer_key,
    max(order_date) AS last_order_date,
    string_agg(order_key, ', ' ORDER BY price_rank) AS order_numbers,
    sum(price)::DECIMAL(20, 2) AS total_spent
FROM top_line_items
GROUP BY ALL
