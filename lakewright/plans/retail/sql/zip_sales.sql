SELECT channel, home_zip, home_city, sum(sales_price) AS sales_amt
FROM channel_sales
JOIN date_dim ON sold_date_sk = date_sk
JOIN shoppers USING (customer_sk)
LEFT JOIN item_dim USING (item_sk)
WHERE channel IN ('catalog', 'web') AND d_year = 2000 AND d_qoy = 2
  AND (home_state IN ('CA', 'WA', 'GA') OR sales_price > 150
    OR item_id IN (SELECT item_id FROM item_dim WHERE category = 'Jewelry'))
GROUP BY ALL
