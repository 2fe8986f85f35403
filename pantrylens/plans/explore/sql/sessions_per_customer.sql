SELECT customer_id, count(DISTINCT session_id) AS session_count FROM website_activity GROUP BY ALL
