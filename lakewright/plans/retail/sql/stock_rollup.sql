SELECT (4 - bit_count(grouping(product_name, brand, item_class, category)))::INT AS depth,
       product_name, brand, item_class, category,
       count(quantity_on_hand) AS readings, avg(quantity_on_hand) AS avg_on_hand
FROM stock_levels JOIN date_dim USING (date_sk) JOIN item_dim USING (item_sk)
WHERE d_year = 2000
GROUP BY ROLLUP (product_name, brand, item_class, category)
HAVING count(*) > 0
