WITH returned AS (
    SELECT s.*, refunded_cash FROM channel_sales s JOIN channel_returns USING (channel, order_number, item_sk)
)
SELECT item_sk, outlet_sk,
       count(*) FILTER (d_year = 1999) AS lines_1999, count(*) FILTER (d_year = 2000) AS lines_2000,
       sum(wholesale_cost) FILTER (d_year = 1999) AS cost_1999, sum(wholesale_cost) FILTER (d_year = 2000) AS cost_2000,
       sum(list_price) FILTER (d_year = 1999) AS list_1999, sum(list_price) FILTER (d_year = 2000) AS list_2000,
       sum(coupon_amt) FILTER (d_year = 1999) AS coupon_1999, sum(coupon_amt) FILTER (d_year = 2000) AS coupon_2000
FROM returned JOIN date_dim ON sold_date_sk = date_sk
WHERE channel = 'store' AND outlet_sk IS NOT NULL AND item_sk IN (
    SELECT item_sk FROM returned WHERE channel = 'catalog'
    GROUP BY item_sk HAVING sum(list_price * quantity) > 2 * sum(refunded_cash))
GROUP BY ALL
HAVING lines_2000 BETWEEN 1 AND lines_1999
