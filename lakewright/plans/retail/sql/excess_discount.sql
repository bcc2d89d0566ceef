WITH excessive AS (
    SELECT channel, manufact_id, ext_discount_amt
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
    WHERE channel IN ('catalog', 'web') AND d_date BETWEEN DATE '2000-01-27' AND DATE '2000-04-26'
    WINDOW item AS (PARTITION BY channel, item_sk)
    QUALIFY ext_discount_amt * 10 * count(ext_discount_amt) OVER item > 13 * sum(ext_discount_amt) OVER item
)
SELECT channel, manufact_id, count(*) AS line_count, sum(ext_discount_amt) AS excess_discount
FROM excessive
GROUP BY ALL
