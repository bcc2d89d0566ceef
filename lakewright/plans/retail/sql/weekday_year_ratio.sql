WITH weekly AS (
    SELECT outlet_sk, d_week_seq, sum(sales_price) AS sold,
           sum(sales_price) FILTER (d_dow = 0) AS sun, sum(sales_price) FILTER (d_dow = 1) AS mon,
           sum(sales_price) FILTER (d_dow = 2) AS tue, sum(sales_price) FILTER (d_dow = 3) AS wed,
           sum(sales_price) FILTER (d_dow = 4) AS thu, sum(sales_price) FILTER (d_dow = 5) AS fri,
           sum(sales_price) FILTER (d_dow = 6) AS sat
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk
    WHERE channel = 'store'
    GROUP BY ALL
)
SELECT a.outlet_sk, a.d_week_seq, a.sold AS week_sales, b.sold AS later_week_sales,
       a.sun::DOUBLE / nullif(b.sun, 0) AS sun_ratio, a.mon::DOUBLE / nullif(b.mon, 0) AS mon_ratio,
       a.tue::DOUBLE / nullif(b.tue, 0) AS tue_ratio, a.wed::DOUBLE / nullif(b.wed, 0) AS wed_ratio,
       a.thu::DOUBLE / nullif(b.thu, 0) AS thu_ratio, a.fri::DOUBLE / nullif(b.fri, 0) AS fri_ratio,
       a.sat::DOUBLE / nullif(b.sat, 0) AS sat_ratio
FROM weekly a JOIN weekly b ON b.outlet_sk = a.outlet_sk AND b.d_week_seq = a.d_week_seq + 52
