-- uses: cleaned_addresses, cleaned_suppliers, lookup_rows, typed_deliveries
WITH flagged (check_name, failed) AS (
    SELECT 'customer_without_address', NOT EXISTS (FROM customer_address a WHERE a.customer_id = c.customer_id)
    FROM customer_data c
    UNION ALL
    SELECT 'address_unknown_customer', NOT EXISTS (FROM customer_data c WHERE c.customer_id = a.customer_id)
    FROM customer_address a
    UNION ALL
    SELECT 'address_unknown_place', NOT EXISTS (FROM lookup_rows p WHERE p.city = a.city AND p.state = a.state)
    FROM cleaned_addresses a
    UNION ALL
    SELECT 'supplier_unknown_place', NOT EXISTS (FROM lookup_rows p WHERE p.city = s.city AND p.state = s.state)
    FROM cleaned_suppliers s
    UNION ALL
    SELECT 'place_unreadable_point', lon IS NULL FROM lookup_rows
    UNION ALL
    SELECT 'survey_unknown_customer', NOT EXISTS (FROM customer_data c WHERE c.customer_id = s.customer_id)
    FROM customer_survey s
    UNION ALL
    SELECT 'survey_unknown_tag', NOT EXISTS (FROM recipe_tags t WHERE t.tag_id = s.tag_id) FROM customer_survey s
    UNION ALL
    SELECT 'recipe_without_tags', coalesce(list_count(tag_list), 0) = 0 FROM recipe
    UNION ALL
    SELECT 'event_repeated', row_number() OVER (PARTITION BY event_id) > 1 FROM website_activity
    UNION ALL
    SELECT 'event_without_session', session_id IS NULL FROM website_activity
    UNION ALL
    SELECT 'event_without_timestamp', event_timestamp IS NULL FROM website_activity
    UNION ALL
    SELECT 'event_unreadable_payload', payload IS NULL FROM typed_deliveries
), checks (check_name) AS (
    VALUES ('customer_without_address'), ('address_unknown_customer'), ('address_unknown_place'),
        ('supplier_unknown_place'), ('place_unreadable_point'), ('survey_unknown_customer'),
        ('survey_unknown_tag'), ('recipe_without_tags'), ('event_repeated'), ('event_without_session'),
        ('event_without_timestamp'), ('event_unreadable_payload')
)
SELECT check_name, count(failed) AS rows_checked, count(*) FILTER (failed) AS rows_failed
FROM checks LEFT JOIN flagged USING (check_name)
GROUP BY ALL
