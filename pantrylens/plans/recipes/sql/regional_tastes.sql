-- uses: cleaned_addresses, lookup_rows, wanted_tags
WITH lifted AS (
    SELECT state, tag, count(DISTINCT customer_id) AS customer_count,
        customer_count * sum(customer_count) OVER ()
            / (sum(customer_count) OVER (PARTITION BY state) * sum(customer_count) OVER (PARTITION BY tag)) AS lift
    FROM cleaned_addresses SEMI JOIN lookup_rows USING (city, state) JOIN wanted_tags USING (customer_id)
    GROUP BY state, tag
)
SELECT *, row_number() OVER (PARTITION BY state ORDER BY lift DESC, tag)::INT AS taste_rank
FROM lifted
WHERE lift > 1 AND customer_count >= 5
QUALIFY taste_rank <= 5
