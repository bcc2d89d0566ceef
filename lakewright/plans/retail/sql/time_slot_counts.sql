SELECT outlet_sk, sold_second // 1800 AS half_hour, count(*) AS line_count
FROM channel_sales JOIN shoppers USING (customer_sk)
WHERE channel = 'store' AND outlet_sk IS NOT NULL AND sold_second // 3600 BETWEEN 8 AND 20
  AND household.vehicle_count <= household.dep_count + 2
GROUP BY ALL
