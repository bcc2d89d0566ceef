SELECT channel, d_year, category, sum(ext_sales_price) AS revenue,
       coalesce(sum(ext_sales_price) FILTER (promo_sk IS NOT NULL), 0) AS promoted_revenue,
       100 * (promoted_revenue::DOUBLE / nullif(revenue, 0)) AS promoted_pct,
       (count(*) FILTER (sold_second BETWEEN 28800 AND 35999))::DOUBLE
           / nullif(count(*) FILTER (sold_second BETWEEN 68400 AND 75599), 0) AS am_pm_ratio
FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
GROUP BY channel, d_year, category
