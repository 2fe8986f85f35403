-- uses: line_triples
SELECT * FROM line_triples WHERE customer_key IS NOT NULL AND priority IS NOT NULL
