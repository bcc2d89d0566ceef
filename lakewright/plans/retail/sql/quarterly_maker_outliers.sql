WITH quarterly AS (
    SELECT manufact_id, d_qoy, sum(sales_price) AS quarter_sales
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
    WHERE channel = 'store' AND d_year = 2000
    GROUP BY ALL
)
SELECT *, avg(quarter_sales::DOUBLE) OVER maker AS avg_quarter_sales
FROM quarterly
WINDOW maker AS (PARTITION BY manufact_id)
QUALIFY sum(quarter_sales) OVER maker > 0
    AND abs(quarter_sales * count(quarter_sales) OVER maker - sum(quarter_sales) OVER maker) * 10
        > sum(quarter_sales) OVER maker
