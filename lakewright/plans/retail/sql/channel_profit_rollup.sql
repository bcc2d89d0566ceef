SELECT (2 - grouping(s.channel) - grouping(s.outlet_sk))::INT AS depth, s.channel, s.outlet_sk,
       sum(ext_sales_price) AS sales_amt, sum(coalesce(return_amt, 0)) AS returns_amt,
       sum(net_profit - coalesce(net_loss, 0)) AS profit
FROM channel_sales s
JOIN date_dim ON sold_date_sk = date_sk
JOIN item_dim USING (item_sk)
LEFT JOIN channel_returns USING (channel, order_number, item_sk)
WHERE d_date BETWEEN DATE '2000-08-23' AND DATE '2000-09-22' AND current_price > 50
GROUP BY ROLLUP (s.channel, s.outlet_sk)
HAVING count(*) > 0
