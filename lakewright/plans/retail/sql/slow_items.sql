WITH revenues AS (
    SELECT outlet_sk, item_sk, sum(sales_price) AS revenue
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk
    WHERE channel = 'store' AND d_year = 1998
    GROUP BY ALL
), stores AS (
    SELECT outlet_sk, sum(revenue) AS earned, count(revenue) AS items FROM revenues GROUP BY ALL
)
SELECT outlet_sk, item_sk, product_name, brand, revenue, earned::DOUBLE / items AS store_avg
FROM revenues JOIN stores USING (outlet_sk) JOIN item_dim USING (item_sk)
WHERE revenue * items * 10 <= earned
