WITH entries AS (
    SELECT channel, outlet_sk, sold_date_sk AS date_sk, ext_sales_price AS sold, NULL AS returned, net_profit AS gain
    FROM channel_sales
    UNION ALL SELECT channel, outlet_sk, returned_date_sk, NULL, return_amt, -net_loss FROM channel_returns
)
SELECT (2 - grouping(channel) - grouping(outlet_sk))::INT AS depth, channel, outlet_sk,
       sum(sold) AS sales_amt, sum(returned) AS returns_amt, sum(gain) AS profit
FROM entries JOIN date_dim USING (date_sk)
WHERE d_date BETWEEN DATE '2000-08-23' AND DATE '2000-09-06'
GROUP BY ROLLUP (channel, outlet_sk)
HAVING count(*) > 0
