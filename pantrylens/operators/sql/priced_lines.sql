-- Going through text rounds halves as they are written in decimal.
SELECT l_orderkey AS order_key, l_partkey AS part_key,
    try_cast(try_cast(l_quantity::VARCHAR AS DECIMAL(19, 0)) AS BIGINT) AS quantity,
    try_cast(l_extendedprice::VARCHAR AS DECIMAL(10, 2)) AS price
FROM lineitem
