WITH means AS (
    SELECT config, avg(elapsed_ms) / 1000 AS took
    FROM request_log
    WHERE phase = 'query' AND request_label LIKE 'Q%' AND elapsed_ms IS NOT NULL AND lower(success) = 'true'
      AND config IN ('flat', 'partitioned')
    GROUP BY config, request_label
)
SELECT config,
       CASE WHEN took < 10 THEN 'under_10' WHEN took < 30 THEN '10_to_30' WHEN took < 60 THEN '30_to_60'
            ELSE '60_up' END AS band,
       count(*) AS queries
FROM means
GROUP BY ALL
