SELECT channel, item_id, count(*) AS line_count, avg(quantity) AS avg_quantity,
       avg(list_price::DOUBLE) AS avg_list_price, avg(coupon_amt::DOUBLE) AS avg_coupon_amt,
       avg(sales_price::DOUBLE) AS avg_sales_price
FROM channel_sales
JOIN date_dim ON sold_date_sk = date_sk
JOIN item_dim USING (item_sk)
JOIN shoppers USING (customer_sk)
WHERE d_year = 2000 AND promo_sk IS NOT NULL AND gender = 'M' AND marital_status = 'S' AND education = 'College'
GROUP BY ALL
