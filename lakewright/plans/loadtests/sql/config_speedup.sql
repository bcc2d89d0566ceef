SELECT request_label, avg(elapsed_ms) FILTER (config = 'flat') / 1000 AS flat_s,
       avg(elapsed_ms) FILTER (config = 'partitioned') / 1000 AS partitioned_s,
       flat_s / nullif(partitioned_s, 0) AS speedup,
       CASE WHEN flat_s < 10 THEN 'under_10' WHEN flat_s < 30 THEN '10_to_30'
            WHEN flat_s < 60 THEN '30_to_60' WHEN flat_s >= 60 THEN '60_up' END AS flat_band,
       CASE WHEN partitioned_s < 10 THEN 'under_10' WHEN partitioned_s < 30 THEN '10_to_30'
            WHEN partitioned_s < 60 THEN '30_to_60' WHEN partitioned_s >= 60 THEN '60_up' END AS partitioned_band
FROM request_log
WHERE phase = 'query' AND request_label LIKE 'Q%' AND elapsed_ms IS NOT NULL AND lower(success) = 'true'
  AND config IN ('flat', 'partitioned')
GROUP BY request_label
