SELECT customer_id, tag_id FROM customer_survey WHERE is_active
