SELECT s.item_sk, stock.warehouse_sk, sold.d_week_seq, count(promo_sk) AS promo_count,
       count(*) - count(promo_sk) AS no_promo_count, count(*) AS total_count
FROM channel_sales s
JOIN date_dim sold ON sold.date_sk = sold_date_sk
JOIN date_dim shipped ON shipped.date_sk = ship_date_sk
JOIN date_dim counted ON counted.d_week_seq = sold.d_week_seq
JOIN stock_levels stock ON stock.item_sk = s.item_sk AND stock.date_sk = counted.date_sk
WHERE channel = 'catalog' AND sold.d_year = 1999 AND shipped.d_date - sold.d_date > 5 AND quantity_on_hand < quantity
GROUP BY ALL
