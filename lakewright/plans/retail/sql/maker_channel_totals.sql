SELECT manufact_id, count(DISTINCT product_name) AS products,
       sum(ext_sales_price) FILTER (channel = 'store') AS store_sales,
       sum(ext_sales_price) FILTER (channel = 'catalog') AS catalog_sales,
       sum(ext_sales_price) FILTER (channel = 'web') AS web_sales,
       sum(ext_sales_price) AS total_sales
FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
WHERE d_year = 1998 AND d_moy = 5
  AND manufact_id IN (SELECT manufact_id FROM item_dim WHERE category = 'Electronics')
GROUP BY ALL
