-- uses: active_preference_counts, ranked_suppliers, typed_events
SELECT customer_id, supplier_id, distance_miles, coalesce(food_pref_count, 0) AS food_pref_count,
    count(DISTINCT session_id) AS session_count,
    count(*) FILTER (is_view) AS view_count,
    max(event_timestamp) AS last_seen
FROM customer_data
LEFT JOIN (SELECT * FROM ranked_suppliers WHERE supplier_rank = 1) USING (customer_id)
LEFT JOIN active_preference_counts USING (customer_id)
LEFT JOIN typed_events USING (customer_id)
GROUP BY ALL
