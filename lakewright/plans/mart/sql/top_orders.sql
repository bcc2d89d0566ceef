WITH sales AS (
    SELECT *, TRY_CAST(l_extendedprice AS DECIMAL(15, 2)) AS total_amount
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN part ON l_partkey = p_partkey
)
SELECT (row_number() OVER (ORDER BY total_amount DESC NULLS LAST, l_orderkey, l_partkey, l_quantity NULLS LAST))::INT
           AS position,
       l_orderkey AS order_id, c_name AS customer_name, p_name AS product, l_quantity AS quantity, total_amount,
       o_orderdate::DATE AS order_date
FROM sales
QUALIFY position <= 15
