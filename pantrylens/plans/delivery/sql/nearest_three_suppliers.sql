-- uses: ranked_suppliers
SELECT * FROM ranked_suppliers WHERE supplier_rank <= 3
