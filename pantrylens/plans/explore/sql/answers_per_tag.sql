SELECT tag_id, count(*) AS answer_count FROM customer_survey GROUP BY ALL
