-- uses: typed_deliveries
WITH texts AS (
    SELECT recipe_id,
        regexp_extract_all(lower(concat_ws(' ', recipe_name, array_to_string(tag_list, ' '))), '[\p{L}\p{Nd}]+') AS words
    FROM recipe
), counted AS (
    SELECT recipe_id, len(words) AS length, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT *, unnest(words) AS word FROM texts)
    GROUP BY 1, 2, 3
), terms AS (
    SELECT term, list_distinct(regexp_extract_all(term, '[\p{L}\p{Nd}]+')) AS words
    FROM (SELECT DISTINCT term FROM typed_deliveries WHERE is_search)
), matches AS (
    SELECT term, recipe_id,
        sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))) AS score
    FROM (SELECT term, len(words) AS wanted, unnest(words) AS word FROM terms) JOIN counted USING (word),
        (SELECT count(*) AS total, avg(len(words)) AS mean FROM texts)
    GROUP BY term, recipe_id, wanted
    HAVING count(*) = wanted
)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY round(score, 6) DESC, recipe_id)::INT AS match_rank,
    recipe_id, score, count(*) OVER (PARTITION BY term) AS match_count
FROM matches
QUALIFY match_rank <= 10
