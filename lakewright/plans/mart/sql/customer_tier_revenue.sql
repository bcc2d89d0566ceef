WITH tiers AS (
    SELECT customer_sk,
           CASE WHEN sum(net_paid) > 3000 THEN 'Gold' WHEN sum(net_paid) > 1500 THEN 'Silver' ELSE 'Bronze' END AS tier
    FROM channel_sales GROUP BY customer_sk
)
SELECT tier, count(DISTINCT customer_sk) AS customers,
       count(DISTINCT (customer_sk, channel, order_number)) AS order_count, sum(net_paid) AS total_revenue
FROM channel_sales JOIN tiers USING (customer_sk)
GROUP BY ALL
