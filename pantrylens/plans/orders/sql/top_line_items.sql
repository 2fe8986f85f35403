-- uses: ranked_lines
SELECT customer_key, price_rank, order_key, order_date, part_key, quantity, price
FROM ranked_lines
WHERE priority = '1-URGENT' AND price_rank <= 3
