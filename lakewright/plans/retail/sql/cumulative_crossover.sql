WITH daily AS (
    SELECT item_sk, d_date, sum(sales_price) FILTER (channel = 'web') AS web,
           sum(sales_price) FILTER (channel = 'store') AS store
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk
    WHERE channel IN ('web', 'store') AND d_year = 2000
    GROUP BY ALL
), running AS (
    SELECT item_sk, d_date, sum(web) OVER so_far AS web_total, sum(store) OVER so_far AS store_total
    FROM daily WINDOW so_far AS (PARTITION BY item_sk ORDER BY d_date)
)
SELECT item_sk, d_date, max(web_total) OVER to_date AS web_cumulative, max(store_total) OVER to_date AS store_cumulative
FROM running
WINDOW to_date AS (PARTITION BY item_sk ORDER BY d_date)
QUALIFY web_cumulative > store_cumulative
