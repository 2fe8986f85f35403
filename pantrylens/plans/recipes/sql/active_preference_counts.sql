SELECT customer_id, count(is_active) AS food_pref_count FROM customer_survey WHERE is_active GROUP BY ALL
