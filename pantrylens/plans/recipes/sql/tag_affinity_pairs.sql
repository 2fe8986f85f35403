-- uses: wanted_tags
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS customers FROM wanted_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS both_count, a.customers AS a_count, b.customers AS b_count,
    count(*) * (SELECT count(DISTINCT customer_id) FROM wanted_tags) / (a.customers * b.customers) AS lift
FROM counted a JOIN counted b ON a.customer_id = b.customer_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.customers, b.customers
HAVING both_count >= 3
