-- uses: priced_lines
SELECT *, row_number() OVER (
    PARTITION BY part_key ORDER BY price DESC NULLS FIRST, order_key, quantity NULLS LAST
)::INT AS price_rank
FROM priced_lines
QUALIFY price_rank <= 3
