SELECT s_suppkey, s_name AS rep_name, count(DISTINCT l_orderkey) AS order_count,
       sum(TRY_CAST(l_extendedprice AS DECIMAL(15, 2))) AS total_revenue,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank
FROM lineitem JOIN supplier ON l_suppkey = s_suppkey
GROUP BY s_suppkey, s_name
