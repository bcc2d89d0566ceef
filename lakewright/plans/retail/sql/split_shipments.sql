WITH lines AS (
    SELECT *, EXISTS (
        SELECT 1 FROM channel_returns r WHERE r.channel = s.channel AND r.order_number = s.order_number) AS has_return
    FROM channel_sales s JOIN date_dim ON ship_date_sk = date_sk
    WHERE channel IN ('catalog', 'web') AND d_date BETWEEN DATE '2002-02-01' AND DATE '2002-04-02' AND EXISTS (
        SELECT 1 FROM channel_sales o
        WHERE o.channel = s.channel AND o.order_number = s.order_number AND o.warehouse_sk <> s.warehouse_sk)
)
SELECT channel, has_return, count(DISTINCT order_number) AS order_count, sum(ext_ship_cost) AS ship_cost,
       sum(net_profit) AS profit
FROM lines
GROUP BY ALL
