SELECT brand, sold_second // 1800 AS half_hour,
       CASE WHEN sold_second // 3600 BETWEEN 6 AND 8 THEN 'breakfast'
            WHEN sold_second // 3600 BETWEEN 17 AND 19 THEN 'dinner' END AS meal_time,
       count(*) AS line_count, count(*) FILTER (channel = 'store') AS store_lines, sum(ext_sales_price) AS revenue
FROM channel_sales JOIN item_dim USING (item_sk)
WHERE sold_second BETWEEN 0 AND 86399
GROUP BY ALL
