SELECT d_year, manufact_id, brand, sum(ext_sales_price) AS revenue, sum(net_profit) AS profit,
       sum(ext_sales_price) FILTER (left(home_zip, 5) <> left(outlet_zip, 5)) AS out_of_area_revenue
FROM channel_sales
JOIN date_dim ON sold_date_sk = date_sk
JOIN item_dim USING (item_sk)
LEFT JOIN shoppers USING (customer_sk)
LEFT JOIN outlets USING (outlet_sk)
WHERE channel = 'store' AND d_moy = 11
GROUP BY ALL
