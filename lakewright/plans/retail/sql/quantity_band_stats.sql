SELECT band, count(quantity) AS line_count, count(list_price) AS priced_lines,
       count(DISTINCT list_price) AS distinct_prices, avg(list_price::DOUBLE) AS avg_list_price,
       CASE WHEN count(quantity) > threshold THEN avg(ext_discount_amt::DOUBLE)
            ELSE avg(net_paid::DOUBLE) END AS chosen_mean
FROM (VALUES (1, 74129), (2, 122840), (3, 56580), (4, 10097), (5, 165306)) AS bands(band, threshold)
LEFT JOIN (SELECT * FROM channel_sales WHERE channel = 'store') ON quantity BETWEEN band * 20 - 19 AND band * 20
GROUP BY band, threshold
