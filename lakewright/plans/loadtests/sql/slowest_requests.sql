SELECT suite_run, phase,
       (row_number() OVER (PARTITION BY suite_run, phase ORDER BY elapsed_ms DESC, start_ms, request_label))::INT
           AS position,
       request_label, elapsed_ms,
       CASE WHEN elapsed_ms >= 60000 THEN ((elapsed_ms + 3000) // 6000 * 0.1) || 'm'
            WHEN elapsed_ms >= 1000 THEN ((elapsed_ms + 5) // 10 * 0.01) || 's'
            ELSE elapsed_ms || 'ms' END AS elapsed_text
FROM request_log
WHERE elapsed_ms IS NOT NULL
  AND (phase = 'query' AND request_label LIKE 'Q%' OR phase = 'insert' AND request_label LIKE 'INSERT INTO%')
QUALIFY position <= IF(phase = 'query', 10, 8)
