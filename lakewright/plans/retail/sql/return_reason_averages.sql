SELECT reason_sk, count(*) AS line_count, avg(quantity) AS avg_quantity,
       avg(refunded_cash::DOUBLE) AS avg_refunded_cash, avg(net_loss::DOUBLE) AS avg_net_loss
FROM channel_sales JOIN channel_returns USING (channel, order_number, item_sk) JOIN date_dim ON sold_date_sk = date_sk
WHERE channel = 'web' AND d_year = 2000 AND reason_sk IS NOT NULL
GROUP BY ALL
