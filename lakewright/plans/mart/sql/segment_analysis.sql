WITH priced AS (SELECT *, TRY_CAST(o_totalprice AS DECIMAL(15, 2)) AS amount FROM orders)
SELECT c_mktsegment AS segment, count(DISTINCT c_custkey) AS customers, count(o_orderkey) AS order_count,
       sum(amount) AS total_revenue,
       round((sum(amount) * 100)::HUGEINT / nullif(count(amount), 0))::BIGINT * 0.01 AS avg_order_value
FROM customer LEFT JOIN priced ON o_custkey = c_custkey
GROUP BY ALL
