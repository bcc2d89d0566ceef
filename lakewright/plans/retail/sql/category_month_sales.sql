SELECT category, count(*) AS line_count, sum(ext_sales_price) AS revenue
FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
WHERE channel = 'store' AND d_year = 2000 AND d_moy = 11
GROUP BY ALL
