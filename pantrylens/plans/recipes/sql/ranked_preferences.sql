-- uses: active_preference_counts, answer_ranks
SELECT customer_id,
    any_value(trim(tag_property, ' ')) FILTER (tag_rank = 1) AS pref_1,
    any_value(trim(tag_property, ' ')) FILTER (tag_rank = 2) AS pref_2,
    any_value(trim(tag_property, ' ')) FILTER (tag_rank = 3) AS pref_3,
    coalesce(any_value(food_pref_count), 0) AS food_pref_count
FROM answer_ranks LEFT JOIN active_preference_counts USING (customer_id)
GROUP BY customer_id
