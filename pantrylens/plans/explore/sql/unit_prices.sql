-- uses: priced_lines
SELECT *, price::DOUBLE / nullif(quantity, 0) AS unit_price FROM priced_lines
