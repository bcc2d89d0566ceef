WITH spend AS (
    SELECT customer_sk, channel, sum(net_paid) FILTER (d_year = 2001) AS earlier,
           sum(net_paid) FILTER (d_year = 2002) AS later
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk
    GROUP BY ALL
    HAVING earlier > 0
)
SELECT p.customer_sk, full_name, s.later::DOUBLE / s.earlier AS store_growth, w.later::DOUBLE / w.earlier AS web_growth,
       c.later::DOUBLE / c.earlier AS catalog_growth
FROM shoppers p
JOIN spend s ON s.customer_sk = p.customer_sk AND s.channel = 'store'
JOIN spend w ON w.customer_sk = p.customer_sk AND w.channel = 'web'
LEFT JOIN spend c ON c.customer_sk = p.customer_sk AND c.channel = 'catalog'
WHERE w.later * s.earlier > s.later * w.earlier
