-- uses: carried_tags
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY recipe_id) AS size FROM carried_tags)
SELECT a.recipe_id AS recipe_id_a, b.recipe_id AS recipe_id_b,
    count(*)::INT AS shared_tags,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.tag = b.tag AND a.recipe_id < b.recipe_id
GROUP BY a.recipe_id, b.recipe_id, a.size, b.size
