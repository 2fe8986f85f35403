-- uses: priced_lines
SELECT order_key, part_key, price FROM priced_lines
