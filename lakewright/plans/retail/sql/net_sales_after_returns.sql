SELECT reason_sk, s.customer_sk, count(*) AS line_count,
       sum((quantity - coalesce(return_quantity, 0)) * sales_price) AS net_sales
FROM channel_sales s JOIN channel_returns USING (channel, order_number, item_sk)
WHERE channel = 'store' AND reason_sk IS NOT NULL AND quantity IS NOT NULL AND sales_price IS NOT NULL
GROUP BY ALL
