SELECT item_id,
       sum(ext_sales_price) FILTER (channel = 'store') AS store_sales,
       sum(ext_sales_price) FILTER (channel = 'catalog') AS catalog_sales,
       sum(ext_sales_price) FILTER (channel = 'web') AS web_sales,
       sum(ext_sales_price) AS total_sales
FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
WHERE d_year = 2001 AND d_moy = 2
  AND item_id IN (SELECT item_id FROM item_dim WHERE color IN ('pale', 'navy', 'olive'))
GROUP BY ALL
