SELECT outlet_sk, trim(outlet_name, ' ') AS outlet_name,
       sum(sales_price) FILTER (d_dow = 0) AS sun_sales, sum(sales_price) FILTER (d_dow = 1) AS mon_sales,
       sum(sales_price) FILTER (d_dow = 2) AS tue_sales, sum(sales_price) FILTER (d_dow = 3) AS wed_sales,
       sum(sales_price) FILTER (d_dow = 4) AS thu_sales, sum(sales_price) FILTER (d_dow = 5) AS fri_sales,
       sum(sales_price) FILTER (d_dow = 6) AS sat_sales
FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN outlets USING (outlet_sk)
WHERE channel = 'store' AND d_year = 2000
GROUP BY ALL
