-- uses: typed_deliveries
WITH seen AS (SELECT DISTINCT session_id, recipe_id FROM typed_deliveries WHERE is_view)
SELECT one.recipe_id,
    row_number() OVER (PARTITION BY one.recipe_id ORDER BY count(*) DESC, other.recipe_id)::INT AS coview_rank,
    other.recipe_id AS other_recipe_id,
    count(*) AS shared_sessions
FROM seen one JOIN seen other ON one.session_id = other.session_id AND one.recipe_id <> other.recipe_id
GROUP BY one.recipe_id, other.recipe_id
HAVING shared_sessions >= 2
QUALIFY coview_rank <= 5
