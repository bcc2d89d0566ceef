WITH spend AS (
    SELECT s.customer_sk, s.outlet_sk, color, sum(net_paid) AS paid
    FROM channel_sales s
    JOIN channel_returns USING (channel, order_number, item_sk)
    JOIN item_dim USING (item_sk)
    JOIN shoppers ON s.customer_sk = shoppers.customer_sk
    WHERE channel = 'store' AND s.outlet_sk IS NOT NULL
    GROUP BY ALL
)
SELECT customer_sk, outlet_sk, paid, (SELECT 0.05 * avg(paid::DOUBLE) FROM spend) AS threshold
FROM spend
WHERE color = 'pale' AND paid * 20 * (SELECT count(paid) FROM spend) > (SELECT sum(paid) FROM spend)
