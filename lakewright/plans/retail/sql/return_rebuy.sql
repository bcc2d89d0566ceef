SELECT sold.d_year, s.item_sk, s.outlet_sk, count(*) AS matches,
       avg(s.quantity) AS sold_avg, stddev_samp(s.quantity) AS sold_stddev,
       avg(return_quantity) AS returned_avg, stddev_samp(return_quantity) AS returned_stddev,
       avg(c.quantity) AS rebought_avg, stddev_samp(c.quantity) AS rebought_stddev
FROM channel_sales s
JOIN channel_returns r USING (channel, order_number, item_sk, customer_sk)
JOIN channel_sales c ON c.channel = 'catalog' AND c.customer_sk = s.customer_sk AND c.item_sk = s.item_sk
JOIN date_dim sold ON sold.date_sk = s.sold_date_sk AND sold.d_qoy = 1
JOIN date_dim back ON back.date_sk = r.returned_date_sk AND back.d_year = sold.d_year AND back.d_qoy <= 3
JOIN date_dim again ON again.date_sk = c.sold_date_sk AND again.d_year = sold.d_year AND again.d_qoy <= 3
WHERE s.channel = 'store'
GROUP BY ALL
