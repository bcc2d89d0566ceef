SELECT l_orderkey AS order_id, c_name AS customer_name, p_name AS product, p_type AS category, l_quantity AS quantity,
       TRY_CAST(p_retailprice AS DECIMAL(15, 2)) AS unit_price,
       TRY_CAST(l_extendedprice AS DECIMAL(15, 2)) AS total_amount,
       r_name AS region, o_orderdate::DATE AS sale_date, s_name AS rep_name
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
LEFT JOIN part ON l_partkey = p_partkey
LEFT JOIN supplier ON l_suppkey = s_suppkey
