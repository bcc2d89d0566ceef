WITH revenues AS (
    SELECT channel, category, item_class, item_id, sum(ext_sales_price) AS revenue
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
    WHERE d_date BETWEEN DATE '1999-02-22' AND DATE '1999-03-24' AND category IN ('Sports', 'Books', 'Home')
    GROUP BY ALL
)
SELECT *, 100 * (revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY channel, item_class), 0)) AS share_pct
FROM revenues
