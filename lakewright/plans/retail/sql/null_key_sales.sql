WITH missing AS (
    SELECT *, 'customer_sk' AS missing_key FROM channel_sales WHERE customer_sk IS NULL
    UNION ALL SELECT *, 'outlet_sk' FROM channel_sales WHERE outlet_sk IS NULL
    UNION ALL SELECT *, 'warehouse_sk' FROM channel_sales WHERE warehouse_sk IS NULL AND channel <> 'store'
)
SELECT channel, missing_key, d_year, d_qoy, category, count(*) AS line_count, sum(ext_sales_price) AS revenue
FROM missing JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
GROUP BY ALL
