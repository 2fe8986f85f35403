-- uses: priced_lines
SELECT quantity, avg(price) AS avg_price FROM priced_lines GROUP BY ALL
