SELECT order_number, customer_sk, outlet_sk, full_name, count(*) AS line_count, sum(coupon_amt) AS coupon_total,
       sum(net_profit) AS profit
FROM channel_sales
JOIN date_dim ON sold_date_sk = date_sk
JOIN shoppers USING (customer_sk)
JOIN outlets USING (outlet_sk)
WHERE channel = 'store' AND d_year BETWEEN 1999 AND 2001 AND d_dow IN (0, 6) AND home_city <> outlet_city
  AND (household.dep_count = 4 OR household.vehicle_count = 3)
GROUP BY ALL
