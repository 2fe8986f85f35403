-- uses: line_triples
SELECT customer_key, COLUMNS('part_.*') FROM line_triples WHERE priority = '1-URGENT'
