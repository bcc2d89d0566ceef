WITH margins AS (
    SELECT (2 - bit_count(grouping(category, item_class)))::INT AS depth, category, item_class,
           round((sum(net_profit) * 100)::HUGEINT * 1000000 / nullif((sum(ext_sales_price) * 100)::HUGEINT, 0))::BIGINT
               * 0.000001 AS gross_margin
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN item_dim USING (item_sk)
    WHERE channel = 'store' AND d_year = 2001
    GROUP BY ROLLUP (category, item_class)
    HAVING count(*) > 0
)
SELECT *, rank() OVER (
    PARTITION BY depth, CASE WHEN depth = 2 THEN category END ORDER BY gross_margin NULLS LAST) AS margin_rank
FROM margins
