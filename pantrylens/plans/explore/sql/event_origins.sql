-- uses: typed_deliveries
SELECT event_id,
    json_extract_string(payload, '$.device') AS device,
    json_extract_string(payload, '$.referrer') AS referrer
FROM typed_deliveries
