WITH lines AS (
    SELECT * FROM channel_sales LEFT JOIN date_dim ON sold_date_sk = date_sk
), frequent AS (
    SELECT item_sk FROM lines WHERE channel = 'store' AND d_year BETWEEN 2000 AND 2003
    GROUP BY item_sk, d_date HAVING count(*) > 4
), spends AS (
    SELECT customer_sk, sum(quantity * sales_price) AS lifetime,
           sum(quantity * sales_price) FILTER (d_year BETWEEN 2000 AND 2003) AS recent
    FROM lines JOIN shoppers USING (customer_sk) WHERE channel = 'store' GROUP BY ALL
)
SELECT customer_sk, d_moy, count(*) AS line_count, sum(quantity * list_price) AS sales_amt
FROM lines
WHERE channel IN ('catalog', 'web') AND d_year = 2000 AND item_sk IN (SELECT item_sk FROM frequent)
  AND customer_sk IN (SELECT customer_sk FROM spends WHERE lifetime * 2 > (SELECT max(recent) FROM spends))
GROUP BY ALL
