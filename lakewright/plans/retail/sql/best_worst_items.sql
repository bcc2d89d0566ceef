WITH ranked AS (
    SELECT outlet_sk, item_sk, product_name, round((sum(net_profit) * 100)::BIGINT / count(*))::BIGINT * 0.01 AS profit,
           rank() OVER (PARTITION BY outlet_sk ORDER BY profit DESC) AS from_top,
           rank() OVER (PARTITION BY outlet_sk ORDER BY profit) AS from_bottom
    FROM channel_sales JOIN item_dim USING (item_sk)
    WHERE channel = 'store' AND outlet_sk IS NOT NULL AND net_profit IS NOT NULL
    GROUP BY outlet_sk, item_sk, product_name
)
SELECT best.outlet_sk, best.item_sk AS best_item_sk, worst.item_sk AS worst_item_sk, best.from_top AS item_rank,
       best.product_name AS best_name, worst.product_name AS worst_name,
       best.profit AS best_profit, worst.profit AS worst_profit
FROM ranked best JOIN ranked worst ON best.outlet_sk = worst.outlet_sk AND best.from_top = worst.from_bottom
WHERE best.from_top <= 10
