WITH lines AS (
    SELECT *, quantity * list_price AS worth FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk
    WHERE d_year BETWEEN 1999 AND 2001
), everywhere AS (
    SELECT brand, item_class, category FROM lines JOIN item_dim USING (item_sk)
    WHERE channel IN ('store', 'catalog', 'web') GROUP BY brand, item_class, category HAVING count(DISTINCT channel) = 3
), cells AS (
    SELECT channel, brand, item_class, category, sum(worth) AS amount, count(*) AS line_total
    FROM lines JOIN item_dim USING (item_sk) JOIN everywhere USING (brand, item_class, category)
    WHERE d_year = 2001 AND d_moy = 11
    GROUP BY ALL
    HAVING sum(worth) * (SELECT count(worth) FROM lines) > (SELECT sum(worth) FROM lines)
)
SELECT (4 - bit_count(grouping(channel, brand, item_class, category)))::INT AS depth,
       channel, brand, item_class, category, sum(amount) AS sales_amt, sum(line_total)::BIGINT AS line_count
FROM cells
GROUP BY ROLLUP (channel, brand, item_class, category)
HAVING count(*) > 0
