-- uses: priced_lines
SELECT order_key, sum(price)::DECIMAL(20, 2) AS total FROM priced_lines GROUP BY ALL
