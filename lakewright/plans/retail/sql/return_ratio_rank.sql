WITH sums AS (
    SELECT channel, item_sk, sum(coalesce(return_quantity, 0)) AS units_back, sum(quantity) AS units,
           (sum(coalesce(return_amt, 0)) * 100)::HUGEINT AS cents_back, (sum(net_paid) * 100)::HUGEINT AS cents
    FROM channel_sales
    JOIN channel_returns USING (channel, order_number, item_sk)
    JOIN date_dim ON sold_date_sk = date_sk
    WHERE d_year = 2001 AND d_moy = 12 AND net_profit > 1 AND net_paid > 0 AND quantity > 0
    GROUP BY ALL
), ratios AS (
    SELECT channel, item_sk, round(10000 * units_back / units)::BIGINT * 0.0001 AS quantity_ratio,
           round(10000 * cents_back / cents)::BIGINT * 0.0001 AS value_ratio
    FROM sums
)
SELECT *, rank() OVER (PARTITION BY channel ORDER BY quantity_ratio) AS quantity_rank,
       rank() OVER (PARTITION BY channel ORDER BY value_ratio) AS value_rank
FROM ratios
QUALIFY quantity_rank <= 10 OR value_rank <= 10
