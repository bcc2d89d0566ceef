SELECT c_name AS customer_name, p_name AS product, TRY_CAST(l_extendedprice AS DECIMAL(15, 2)) AS total_amount
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
JOIN part ON l_partkey = p_partkey
WHERE r_name = 'ASIA' AND p_type = 'ECONOMY'
