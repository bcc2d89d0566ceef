SELECT outlet_state AS state, item_id,
       coalesce(sum(ext_sales_price - coalesce(refunded_cash, 0)) FILTER (d_date < '2000-03-11'), 0) AS sales_before,
       coalesce(sum(ext_sales_price - coalesce(refunded_cash, 0)) FILTER (d_date >= '2000-03-11'), 0) AS sales_after
FROM channel_sales
JOIN date_dim ON sold_date_sk = date_sk
JOIN item_dim USING (item_sk)
JOIN outlets ON warehouse_sk = outlets.outlet_sk
LEFT JOIN channel_returns USING (channel, order_number, item_sk)
WHERE channel = 'catalog' AND d_date BETWEEN DATE '2000-02-10' AND DATE '2000-04-10'
GROUP BY ALL
