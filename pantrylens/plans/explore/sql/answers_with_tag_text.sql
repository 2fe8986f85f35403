SELECT tag_id, customer_id, is_active, tag_property FROM customer_survey LEFT JOIN recipe_tags USING (tag_id)
