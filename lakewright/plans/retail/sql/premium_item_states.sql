WITH means AS (
    SELECT category, round((sum(current_price) * 100)::BIGINT / count(current_price))::BIGINT * 0.01 AS mean_price
    FROM item_dim WHERE current_price IS NOT NULL GROUP BY ALL
)
SELECT home_state, d_year, d_moy, count(*) AS line_count
FROM channel_sales
JOIN date_dim ON sold_date_sk = date_sk
JOIN shoppers USING (customer_sk)
JOIN item_dim USING (item_sk)
JOIN means USING (category)
WHERE channel = 'store' AND current_price > 1.2 * mean_price
GROUP BY ALL
HAVING count(*) >= 10
