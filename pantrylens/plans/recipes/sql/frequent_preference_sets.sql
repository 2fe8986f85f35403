-- uses: wanted_tags
WITH RECURSIVE everyone AS (
    SELECT count(DISTINCT customer_id) AS customers FROM wanted_tags
), held AS (
    SELECT DISTINCT customer_id, []::VARCHAR[] AS tags FROM wanted_tags
    UNION ALL
    SELECT customer_id, list_append(tags, tag)
    FROM held JOIN wanted_tags USING (customer_id), everyone
    WHERE tag > coalesce(tags[-1], '')
    QUALIFY count(*) OVER (PARTITION BY tags, tag) >= greatest(3, customers / 200)
)
SELECT tags, len(tags)::INT AS set_size, count(*) AS customer_count, count(*) / customers AS support
FROM held, everyone
WHERE len(tags) > 0
GROUP BY tags, customers
