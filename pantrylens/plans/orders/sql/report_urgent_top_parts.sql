-- uses: line_triples
SELECT * EXCLUDE (priority)
FROM line_triples
WHERE priority = '1-URGENT'
    AND customer_key IN (SELECT c_custkey FROM customer WHERE upper(c_mktsegment) = 'AUTOMOBILE')
ORDER BY last_order_date DESC NULLS FIRST, customer_key
LIMIT 100
