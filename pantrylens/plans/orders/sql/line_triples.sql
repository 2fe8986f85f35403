-- Every customer and priority with three lines, null ones included.
-- uses: ranked_lines
WITH gathered AS (
    SELECT customer_key, priority,
        max(order_date) AS last_order_date,
        string_agg(order_key, ', ' ORDER BY price_rank) AS order_numbers,
        sum(price)::DECIMAL(20, 2) AS total_spent,
        list({'part': part_key, 'quantity': quantity, 'price': price} ORDER BY price_rank) AS top
    FROM ranked_lines
    WHERE price_rank <= 3
    GROUP BY customer_key, priority
    HAVING count(*) = 3
)
SELECT * EXCLUDE (top),
    top[1].part AS part_1_key, top[1].quantity AS part_1_quantity, top[1].price AS part_1_price,
    top[2].part AS part_2_key, top[2].quantity AS part_2_quantity, top[2].price AS part_2_price,
    top[3].part AS part_3_key, top[3].quantity AS part_3_quantity, top[3].price AS part_3_price
FROM gathered
