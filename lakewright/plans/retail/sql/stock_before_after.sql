SELECT warehouse_sk, item_id,
       coalesce(sum(quantity_on_hand) FILTER (d_date < DATE '2000-03-11'), 0)::BIGINT AS stock_before,
       coalesce(sum(quantity_on_hand) FILTER (d_date >= DATE '2000-03-11'), 0)::BIGINT AS stock_after
FROM stock_levels JOIN date_dim USING (date_sk) JOIN item_dim USING (item_sk)
WHERE d_date BETWEEN DATE '2000-02-10' AND DATE '2000-04-10'
GROUP BY ALL
HAVING stock_before > 0 AND stock_after * 6 BETWEEN stock_before * 4 AND stock_before * 9
