WITH quarterly AS (
    SELECT home_county, d_year, d_qoy, d_year * 4 + d_qoy AS quarter_no,
           sum(ext_sales_price) FILTER (channel = 'web') AS web,
           sum(ext_sales_price) FILTER (channel = 'store') AS store
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN shoppers USING (customer_sk)
    GROUP BY ALL
)
SELECT a.home_county, a.d_year, a.d_qoy,
       b.web::DOUBLE / a.web AS web_growth_1, b.store::DOUBLE / a.store AS store_growth_1,
       c.web::DOUBLE / b.web AS web_growth_2, c.store::DOUBLE / b.store AS store_growth_2
FROM quarterly a
JOIN quarterly b ON b.home_county = a.home_county AND b.quarter_no = a.quarter_no + 1
JOIN quarterly c ON c.home_county = a.home_county AND c.quarter_no = a.quarter_no + 2
WHERE a.web > 0 AND a.store > 0 AND b.web > 0 AND b.store > 0
  AND b.web * a.store > b.store * a.web AND c.web * b.store > c.store * b.web
