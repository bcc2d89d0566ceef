WITH lines AS (
    SELECT * FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk WHERE d_year = 2000 AND customer_sk IS NOT NULL
), visits AS (
    SELECT list(DISTINCT channel) AS seen FROM lines WHERE channel IN ('store', 'catalog', 'web')
    GROUP BY customer_sk, sold_date_sk
), pairs AS (
    SELECT list(DISTINCT channel) AS seen FROM lines WHERE channel IN ('store', 'catalog')
    GROUP BY customer_sk, item_sk
)
SELECT (SELECT count(*) FROM visits WHERE len(seen) = 3) AS days_all_channels,
       (SELECT count(*) FROM visits WHERE seen = ['store']) AS days_store_only,
       (SELECT count(*) FROM pairs WHERE seen = ['store']) AS pairs_store_only,
       (SELECT count(*) FROM pairs WHERE seen = ['catalog']) AS pairs_catalog_only,
       (SELECT count(*) FROM pairs WHERE len(seen) = 2) AS pairs_both
