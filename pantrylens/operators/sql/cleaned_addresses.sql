SELECT address_id, customer_id,
    upper(trim(customer_city, ' ')) AS city,
    upper(trim(customer_state, ' ')) AS state,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(trim(customer_city, ' '), ' ')], ' ')
        AS titled_city
FROM customer_address
