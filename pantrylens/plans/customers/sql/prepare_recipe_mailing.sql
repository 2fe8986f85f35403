-- uses: duplicate_customer_groups, report_recipe_suggestion
WITH checked AS (
    SELECT customer_id, group_id, lower(trim(email, ' ')) AS address, recipe_name,
        CASE
            WHEN regexp_full_match(address, '[^@\x00-\x20]+@[^@\x00-\x20]+') IS NOT TRUE THEN 'bad_email'
            WHEN recipe_name IS NULL THEN 'no_recipe'
        END AS fault
    FROM report_recipe_suggestion JOIN duplicate_customer_groups USING (customer_id)
), decided AS (
    SELECT *, coalesce(fault, if(rank() OVER person = 1, 'mail', 'duplicate')) AS status
    FROM checked
    WINDOW person AS (PARTITION BY group_id, fault ORDER BY customer_id)
)
SELECT customer_id, address AS email, recipe_name, status,
    if(status = 'mail', (rank() OVER (PARTITION BY status ORDER BY address, customer_id) + 999) // 1000, NULL) AS batch_no
FROM decided
