WITH cells AS (
    SELECT (8 - bit_count(grouping(category, item_class, brand, product_name, d_year, d_qoy, d_moy, outlet_sk)))::INT
               AS depth,
           category, item_class, brand, product_name, d_year, d_qoy, d_moy, outlet_sk,
           sum(coalesce(sales_price * quantity, 0)) AS sales_amt
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
    WHERE channel = 'store' AND d_year = 2000 AND outlet_sk IS NOT NULL
    GROUP BY ROLLUP (category, item_class, brand, product_name, d_year, d_qoy, d_moy, outlet_sk)
    HAVING count(*) > 0
)
SELECT *, rank() OVER (PARTITION BY category ORDER BY sales_amt DESC) AS sales_rank
FROM cells
QUALIFY sales_rank <= 100
