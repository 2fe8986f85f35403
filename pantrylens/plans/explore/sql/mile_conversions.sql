-- uses: metres_to_hub
SELECT address_id, metres * 0.000621371::DOUBLE AS supplier_miles, metres / 1609 AS hub_miles FROM metres_to_hub
