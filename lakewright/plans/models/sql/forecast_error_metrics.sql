WITH records AS (
    SELECT string_split(unnest(regexp_split_to_array(try(decode(content)), '\r?\n')[2:]), ',') AS f
    FROM bucket_objects WHERE bucket = 'panel' AND object_name LIKE '%.csv'
), actuals AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS cfips, date_trunc('month', TRY_CAST(f[3] AS DATE))::DATE AS month_start,
           avg(TRY_CAST(f[4] AS DOUBLE)) AS density
    FROM records WHERE len(f) = 4 AND isfinite(TRY_CAST(f[4] AS DOUBLE)) GROUP BY ALL
), scored AS (
    SELECT a.month_start, abs(a.density - p.density) AS miss, a.density + abs(p.density) AS magnitude
    FROM actuals a JOIN actuals p ON p.cfips = a.cfips AND p.month_start = a.month_start - INTERVAL 1 MONTH
)
SELECT month_start, count(*) AS pairs, avg(miss * miss) AS mse, avg(miss) AS mae,
       avg(IF(magnitude = 0, 0, 200 * miss / magnitude)) AS smape
FROM scored
GROUP BY ROLLUP (month_start)
HAVING count(*) > 0
