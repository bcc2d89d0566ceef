SELECT home_zip, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(ext_sales_price) AS revenue
FROM channel_sales JOIN shoppers USING (customer_sk)
WHERE channel = 'store'
  AND (marital_status = 'M' AND education = '4 yr Degree' AND sales_price BETWEEN 100 AND 150
    OR marital_status = 'D' AND education = '2 yr Degree' AND sales_price BETWEEN 50 AND 100
    OR marital_status = 'S' AND education = 'College' AND sales_price BETWEEN 150 AND 200)
  AND (home_state IN ('CO', 'OH', 'TX') AND net_profit BETWEEN 0 AND 2000
    OR home_state IN ('OR', 'MN', 'KY') AND net_profit BETWEEN 150 AND 3000
    OR home_state IN ('VA', 'CA', 'MS') AND net_profit BETWEEN 50 AND 25000)
GROUP BY ALL
