SELECT item_sk, item_id, item_desc, current_price
FROM item_dim
WHERE current_price BETWEEN 68 AND 98
  AND item_sk IN (SELECT item_sk FROM channel_sales WHERE channel = 'catalog')
  AND item_sk IN (
      SELECT item_sk FROM stock_levels JOIN date_dim USING (date_sk)
      WHERE d_date BETWEEN DATE '2000-02-01' AND DATE '2000-04-01' AND quantity_on_hand BETWEEN 100 AND 500)
