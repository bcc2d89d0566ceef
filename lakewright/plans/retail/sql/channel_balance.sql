WITH revenues AS (
    SELECT item_id, sum(ext_sales_price) FILTER (channel = 'store') AS store,
           sum(ext_sales_price) FILTER (channel = 'catalog') AS catalogue,
           sum(ext_sales_price) FILTER (channel = 'web') AS web
    FROM channel_sales JOIN item_dim USING (item_sk) GROUP BY ALL
), returned AS (
    SELECT item_id, coalesce(sum(return_quantity) FILTER (channel = 'store'), 0) AS store_units,
           coalesce(sum(return_quantity) FILTER (channel = 'catalog'), 0) AS catalog_units,
           coalesce(sum(return_quantity) FILTER (channel = 'web'), 0) AS web_units,
           nullif(store_units + catalog_units + web_units, 0) AS all_units
    FROM channel_returns JOIN item_dim USING (item_sk) GROUP BY item_id
)
SELECT item_id, store AS store_revenue, catalogue AS catalog_revenue, web AS web_revenue,
       greatest(store, catalogue, web) * 10 <= least(store, catalogue, web) * 11 AS balanced,
       100 * (store_units / all_units) AS store_return_pct, 100 * (catalog_units / all_units) AS catalog_return_pct,
       100 * (web_units / all_units) AS web_return_pct
FROM revenues LEFT JOIN returned USING (item_id)
WHERE store > 0 AND catalogue > 0 AND web > 0
