-- uses: priced_lines
SELECT order_key, part_key, quantity
FROM priced_lines
QUALIFY rank() OVER (PARTITION BY order_key ORDER BY quantity DESC NULLS LAST) = 1
