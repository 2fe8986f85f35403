SELECT o_orderkey AS order_key, o_custkey AS customer_key, CAST(o_orderdate AS DATE) AS order_date,
    upper(o_orderpriority) AS priority
FROM orders
