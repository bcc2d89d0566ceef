WITH per_phase AS (
    SELECT suite_run, count(*) AS timed, count(*) FILTER (lower(success) IS DISTINCT FROM 'true') AS failures,
           max(start_ms + elapsed_ms) - min(start_ms) AS span_ms
    FROM request_log WHERE elapsed_ms IS NOT NULL GROUP BY suite_run, phase
)
SELECT suite_run, count(*) AS phases, sum(timed)::BIGINT AS samples, sum(failures)::BIGINT AS errors,
       sum(span_ms)::BIGINT AS duration_ms, IF(sum(failures) = 0, 'PASS', 'FAIL') AS verdict
FROM per_phase
GROUP BY suite_run
