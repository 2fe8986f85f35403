-- uses: priced_lines
SELECT order_key, part_key, quantity FROM priced_lines
