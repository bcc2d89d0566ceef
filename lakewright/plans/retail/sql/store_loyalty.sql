SELECT customer_sk, item_sk,
       coalesce(sum(quantity) FILTER (channel = 'store'), 0)::BIGINT AS store_qty,
       coalesce(sum(quantity) FILTER (channel IN ('catalog', 'web')), 0)::BIGINT AS other_qty,
       coalesce(sum(wholesale_cost) FILTER (channel = 'store'), 0) AS store_cost,
       coalesce(sum(wholesale_cost) FILTER (channel IN ('catalog', 'web')), 0) AS other_cost,
       coalesce(sum(sales_price) FILTER (channel = 'store'), 0) AS store_price,
       coalesce(sum(sales_price) FILTER (channel IN ('catalog', 'web')), 0) AS other_price,
       round(100 * store_qty / other_qty)::BIGINT * 0.01 AS loyalty_ratio
FROM channel_sales
JOIN date_dim ON sold_date_sk = date_sk
ANTI JOIN channel_returns USING (channel, order_number, item_sk)
WHERE d_year = 2000 AND customer_sk IS NOT NULL
GROUP BY customer_sk, item_sk
HAVING bool_or(channel = 'store') AND other_qty > 0
