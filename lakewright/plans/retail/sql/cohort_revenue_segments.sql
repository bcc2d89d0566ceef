WITH members AS (
    SELECT DISTINCT category, customer_sk
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
    WHERE channel IN ('catalog', 'web') AND d_year = 1998 AND d_moy = 12 AND category IS NOT NULL
), revenues AS (
    SELECT customer_sk, round(sum(ext_sales_price) * 0.02)::BIGINT AS segment
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk
    WHERE channel = 'store' AND d_year = 1999 AND d_moy <= 3
    GROUP BY ALL
)
SELECT category, segment, count(*) AS customers, segment * 50 AS segment_base
FROM members JOIN revenues USING (customer_sk)
WHERE segment IS NOT NULL
GROUP BY category, segment
