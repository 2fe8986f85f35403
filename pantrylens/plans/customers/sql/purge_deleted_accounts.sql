WITH removed AS (
    SELECT * FROM (
        SELECT customer_id, 'address' AS kind FROM customer_address
        UNION ALL SELECT customer_id, 'answer' FROM customer_survey
        UNION ALL SELECT customer_id, 'event' FROM website_activity
    ) ANTI JOIN customer_data USING (customer_id)
    UNION ALL
    SELECT credited, 'signed out'
    FROM website_activity JOIN (
        SELECT session_id, min(customer_id) AS credited
        FROM website_activity ANTI JOIN customer_data USING (customer_id)
        GROUP BY session_id
    ) USING (session_id)
    WHERE customer_id IS NULL
)
SELECT customer_id, count(*) FILTER (kind = 'address') AS address_rows, count(*) FILTER (kind = 'answer') AS survey_rows,
    count(*) FILTER (kind = 'event') AS event_rows, count(*) FILTER (kind = 'signed out') AS signed_out_rows
FROM removed
WHERE customer_id IS NOT NULL
GROUP BY customer_id
