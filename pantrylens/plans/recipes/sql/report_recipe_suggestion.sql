-- A slot is filled where the sorted answers change.
-- uses: eligible_customers, first_recipes
WITH gathered AS (
    SELECT customer_id, email, first_name, list(tag_property ORDER BY tag_property NULLS LAST) AS sorted
    FROM eligible_customers JOIN customer_survey USING (customer_id) LEFT JOIN recipe_tags USING (tag_id)
    GROUP BY ALL
), slots AS (
    SELECT * EXCLUDE (sorted),
        trim(sorted[1], ' ') AS pref_1,
        trim(nullif(sorted[2], sorted[1]), ' ') AS pref_2,
        trim(nullif(sorted[3], sorted[2]), ' ') AS pref_3
    FROM gathered
)
SELECT * FROM slots LEFT JOIN first_recipes USING (pref_1)
