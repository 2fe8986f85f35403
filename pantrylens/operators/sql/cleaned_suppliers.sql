SELECT supplier_id, supplier_name,
    upper(trim(supplier_city, ' ')) AS city,
    upper(trim(supplier_state, ' ')) AS state
FROM supplier_info
