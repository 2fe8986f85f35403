-- uses: duplicate_customer_groups, cleaned_addresses
WITH people AS (
    SELECT group_id, count(*) AS account_count,
        arg_min(nullif(trim(COLUMNS('^(first_name|last_name|email)$'), ' '), ''), customer_id)
    FROM customer_data JOIN duplicate_customer_groups USING (customer_id)
    GROUP BY group_id
), towns AS (
    SELECT DISTINCT group_id, city, state FROM cleaned_addresses JOIN duplicate_customer_groups USING (customer_id)
), wishes AS (
    SELECT DISTINCT group_id, tag_id FROM customer_survey JOIN duplicate_customer_groups USING (customer_id) WHERE is_active
), visits AS (
    SELECT DISTINCT group_id, event_id FROM website_activity JOIN duplicate_customer_groups USING (customer_id)
)
SELECT group_id AS customer_id, * EXCLUDE (group_id),
    (SELECT count(*) FROM towns WHERE towns.group_id = people.group_id) AS address_count,
    (SELECT count(*) FROM wishes WHERE wishes.group_id = people.group_id) AS active_answers,
    (SELECT count(*) FROM visits WHERE visits.group_id = people.group_id) AS event_count
FROM people
