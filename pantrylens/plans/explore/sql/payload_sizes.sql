-- uses: typed_deliveries
SELECT event_id, payload IS NOT NULL AS is_readable, len(json_keys(payload))::INT AS field_count FROM typed_deliveries
