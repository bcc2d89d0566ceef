WITH monthly AS (
    SELECT category, brand, outlet_sk, d_year, d_moy, sum(sales_price) AS sold,
           row_number() OVER (PARTITION BY category, brand, outlet_sk ORDER BY d_year, d_moy) AS place
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
    WHERE channel = 'store' AND d_date BETWEEN DATE '1998-12-01' AND DATE '2000-01-31'
    GROUP BY category, brand, outlet_sk, d_year, d_moy
), yearly AS (
    SELECT category, brand, outlet_sk, sum(sold) AS year_total, count(sold) AS periods
    FROM monthly WHERE d_year = 1999 GROUP BY ALL
)
SELECT category, brand, outlet_sk, m.d_moy, m.sold AS month_sales, year_total::DOUBLE / periods AS avg_month_sales,
       earlier.sold AS previous_sales, later.sold AS next_sales
FROM monthly m
JOIN yearly USING (category, brand, outlet_sk)
JOIN monthly earlier USING (category, brand, outlet_sk)
JOIN monthly later USING (category, brand, outlet_sk)
WHERE m.d_year = 1999 AND earlier.place = m.place - 1 AND later.place = m.place + 1
  AND year_total > 0 AND abs(m.sold * periods - year_total) * 10 > year_total
