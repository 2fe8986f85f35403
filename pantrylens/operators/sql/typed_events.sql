-- uses: typed_deliveries
SELECT DISTINCT * FROM typed_deliveries
