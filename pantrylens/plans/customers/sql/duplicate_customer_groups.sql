-- uses: cleaned_addresses
WITH RECURSIVE accounts AS (
    SELECT customer_id, nullif(upper(trim(COLUMNS('email|_name$|^city$|state'), ' ')), '')
    FROM customer_data LEFT JOIN cleaned_addresses USING (customer_id)
), links AS MATERIALIZED (
    SELECT a.customer_id AS one, b.customer_id AS other FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (first_name, last_name, city, state)
), reached AS (
    SELECT customer_id, customer_id AS member FROM customer_data
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
