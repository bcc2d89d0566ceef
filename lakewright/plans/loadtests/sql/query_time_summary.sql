WITH times AS (
    SELECT suite_run, request_label,
           CASE WHEN bool_and(elapsed_ms IS NOT NULL AND lower(success) IS NOT DISTINCT FROM 'true')
                THEN round(sum(elapsed_ms) / (100 * count(*)))::BIGINT * 0.1 END AS took
    FROM request_log WHERE phase = 'query' AND request_label LIKE 'Q%' GROUP BY suite_run, request_label
)
SELECT suite_run, count(took) AS finished, count(*) - count(took) AS failed, sum(took) AS total_s,
       exp(avg(CASE WHEN took > 0 THEN ln(took) END)) AS geo_mean_s,
       first(request_label ORDER BY took, request_label) FILTER (took IS NOT NULL) AS fastest_query,
       first(request_label ORDER BY took DESC, request_label) FILTER (took IS NOT NULL) AS slowest_query
FROM times
GROUP BY suite_run
