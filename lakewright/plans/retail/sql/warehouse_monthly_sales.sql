SELECT warehouse_sk,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 1), 0) AS jan_sales,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 2), 0) AS feb_sales,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 3), 0) AS mar_sales,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 4), 0) AS apr_sales,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 5), 0) AS may_sales,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 6), 0) AS jun_sales,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 7), 0) AS jul_sales,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 8), 0) AS aug_sales,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 9), 0) AS sep_sales,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 10), 0) AS oct_sales,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 11), 0) AS nov_sales,
       coalesce(sum(ext_sales_price) FILTER (d_moy = 12), 0) AS dec_sales,
       coalesce(sum(ext_sales_price), 0) AS year_sales,
       coalesce(sum(net_paid), 0) AS year_net,
       coalesce(sum(ext_sales_price), 0)::DOUBLE / nullif(floor_sq_ft, 0) AS sales_per_sq_ft
FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN outlets ON warehouse_sk = outlets.outlet_sk
WHERE channel IN ('catalog', 'web') AND d_year = 2001
GROUP BY warehouse_sk, floor_sq_ft
