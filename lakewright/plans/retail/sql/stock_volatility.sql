WITH counts AS (
    SELECT warehouse_sk, item_sk, d_moy, quantity_on_hand::HUGEINT AS q
    FROM stock_levels JOIN date_dim USING (date_sk) WHERE d_year = 2001 AND quantity_on_hand IS NOT NULL
), unsteady AS (
    SELECT warehouse_sk, item_sk, d_moy, avg(q) AS mean_qty, stddev_samp(q) / avg(q) AS variation
    FROM counts
    GROUP BY ALL
    HAVING count(*) > 1 AND sum(q) > 0
       AND count(*) * (count(*) * sum(q * q) - sum(q) * sum(q)) > (count(*) - 1) * sum(q) * sum(q)
)
SELECT a.*, b.mean_qty AS next_mean_qty, b.variation AS next_variation
FROM unsteady a JOIN unsteady b ON b.warehouse_sk = a.warehouse_sk AND b.item_sk = a.item_sk AND b.d_moy = a.d_moy + 1
