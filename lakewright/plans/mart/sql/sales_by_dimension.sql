WITH sales AS (
    SELECT r_name AS region, p_name AS product, p_type AS category, s_name AS rep_name,
           strftime(o_orderdate, '%Y-%m') AS month, TRY_CAST(l_extendedprice AS DECIMAL(15, 2)) AS amount
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
    LEFT JOIN part ON l_partkey = p_partkey
    LEFT JOIN supplier ON l_suppkey = s_suppkey
), chosen AS (
    SELECT 'rep_name' AS dimension, rep_name AS dimension_value, amount FROM sales WHERE region = 'ASIA'
    UNION ALL SELECT 'product', product, amount FROM sales WHERE region = 'ASIA' AND category = 'ECONOMY'
    UNION ALL SELECT 'month', month, amount FROM sales WHERE category = 'ECONOMY'
)
SELECT dimension, dimension_value, count(*) AS sale_count, sum(amount) AS total_revenue,
       round((sum(amount) * 100)::BIGINT / nullif(count(amount), 0))::BIGINT * 0.01 AS avg_sale_value
FROM chosen
GROUP BY ALL
