-- uses: ordered_events
WITH owned AS (
    SELECT session_id, any_value(customer_id) AS owner
    FROM ordered_events
    GROUP BY session_id
    HAVING count(DISTINCT customer_id) = 1
)
SELECT event_id, session_id, owner AS customer_id
FROM ordered_events JOIN owned USING (session_id)
WHERE ordered_events.customer_id IS NULL
