SELECT DISTINCT customer_id, tag_id, is_active FROM customer_survey
