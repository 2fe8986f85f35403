-- uses: orders_numbered_by_recency
SELECT * EXCLUDE (recency) FROM orders_numbered_by_recency WHERE recency = 1
