SELECT r_name AS region, p_type AS category, count(*) AS sale_count, count(DISTINCT l_orderkey) AS order_count,
       sum(TRY_CAST(l_extendedprice AS DECIMAL(15, 2))) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
LEFT JOIN part ON l_partkey = p_partkey
GROUP BY ALL
