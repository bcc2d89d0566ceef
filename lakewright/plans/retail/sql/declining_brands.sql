WITH net_lines AS (
    SELECT DISTINCT d_year, category, item_class, brand, manufact_id,
           quantity - coalesce(return_quantity, 0) AS net_units, ext_sales_price - coalesce(return_amt, 0) AS amount
    FROM channel_sales
    JOIN date_dim ON sold_date_sk = date_sk
    JOIN item_dim USING (item_sk)
    LEFT JOIN channel_returns USING (channel, order_number, item_sk)
    WHERE d_year IN (2001, 2002)
      AND category IS NOT NULL AND item_class IS NOT NULL AND brand IS NOT NULL AND manufact_id IS NOT NULL
)
SELECT category, item_class, brand, manufact_id,
       (sum(net_units) FILTER (d_year = 2001))::BIGINT AS units_2001,
       (sum(net_units) FILTER (d_year = 2002))::BIGINT AS units_2002,
       sum(amount) FILTER (d_year = 2002) - sum(amount) FILTER (d_year = 2001) AS amount_change
FROM net_lines
GROUP BY ALL
HAVING units_2001 > 0 AND units_2002 * 10 < units_2001 * 9
