WITH spans AS (
    SELECT 'ship' AS kind, channel, outlet_sk, sold_date_sk, ship_date_sk AS end_sk
    FROM channel_sales WHERE channel IN ('catalog', 'web')
    UNION ALL
    SELECT 'return', channel, s.outlet_sk, sold_date_sk, returned_date_sk
    FROM channel_sales s JOIN channel_returns USING (channel, order_number, item_sk, customer_sk)
), delays AS (
    SELECT kind, channel, outlet_sk, ended.d_date - sold.d_date AS delay
    FROM spans JOIN date_dim sold ON sold.date_sk = sold_date_sk JOIN date_dim ended ON ended.date_sk = end_sk
)
SELECT kind, channel, outlet_sk, count(*) FILTER (delay <= 30) AS days_to_30,
       count(*) FILTER (delay BETWEEN 31 AND 60) AS days_31_60, count(*) FILTER (delay BETWEEN 61 AND 90) AS days_61_90,
       count(*) FILTER (delay BETWEEN 91 AND 120) AS days_91_120, count(*) FILTER (delay > 120) AS days_over_120
FROM delays
GROUP BY ALL
