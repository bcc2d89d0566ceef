SELECT suite_run, phase, count(*) AS samples, count(*) FILTER (lower(success) IS DISTINCT FROM 'true') AS errors,
       100 * errors / samples AS error_pct, max(start_ms + elapsed_ms) - min(start_ms) AS span_ms,
       avg(elapsed_ms) AS avg_ms, min(elapsed_ms) AS min_ms, max(elapsed_ms) AS max_ms,
       list_sort(list(elapsed_ms))[samples * 50 // 100 + 1] AS p50_ms,
       list_sort(list(elapsed_ms))[samples * 90 // 100 + 1] AS p90_ms,
       list_sort(list(elapsed_ms))[samples * 99 // 100 + 1] AS p99_ms
FROM request_log
WHERE elapsed_ms IS NOT NULL
GROUP BY suite_run, phase
