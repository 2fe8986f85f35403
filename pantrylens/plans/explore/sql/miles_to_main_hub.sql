-- uses: metres_to_hub
SELECT address_id, round(metres / 1609)::BIGINT AS hub_distance_miles FROM metres_to_hub
