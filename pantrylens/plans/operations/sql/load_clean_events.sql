-- uses: typed_deliveries
WITH flagged AS (
    SELECT day, CASE
        WHEN row_number() OVER (PARTITION BY event_id) > 1 THEN 'duplicate'
        WHEN day IS NULL THEN 'no_timestamp'
        WHEN payload IS NULL THEN 'bad_payload'
        ELSE 'loaded'
    END AS status
    FROM typed_deliveries
)
SELECT day, status, count(*) AS row_count FROM flagged GROUP BY ALL
