WITH completed AS (
    SELECT r_name AS region, TRY_CAST(o_totalprice AS DECIMAL(15, 2)) AS amount
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
    WHERE o_orderstatus = 'F'
)
SELECT region, count(*) AS order_count, sum(amount) AS total_revenue,
       round((sum(amount) * 100)::HUGEINT / nullif(count(amount), 0))::BIGINT * 0.01 AS avg_order_value,
       round((sum(amount) * 100000)::HUGEINT / nullif((sum(sum(amount)) OVER () * 100)::HUGEINT, 0))::BIGINT * 0.1
           AS revenue_pct
FROM completed
GROUP BY region
