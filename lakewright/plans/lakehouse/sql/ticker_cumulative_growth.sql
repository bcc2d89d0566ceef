WITH texts AS (
    SELECT object_name[:-5] AS ticker, regexp_split_to_array(try(decode(content)), '\r?\n')[2:] AS lines
    FROM bucket_objects WHERE bucket = 'market' AND object_name LIKE '%.csv'
), records AS (
    SELECT ticker, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS f FROM texts
), closes AS (
    SELECT ticker, TRY_CAST(f[1] AS DATE) AS quoted_on, arg_max(TRY_CAST(f[5] AS DOUBLE), line_no) AS close
    FROM records
    WHERE len(f) = 6 AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND quoted_on IS NOT NULL
      AND isfinite(TRY_CAST(f[5] AS DOUBLE)) AND TRY_CAST(f[5] AS DOUBLE) > 0
    GROUP BY ALL
), filled AS (
    SELECT ticker, trade_date, arg_max(close, quoted_on) AS close, max(quoted_on) < trade_date AS carried
    FROM (SELECT DISTINCT quoted_on AS trade_date FROM closes) JOIN closes ON quoted_on <= trade_date
    GROUP BY ticker, trade_date
)
SELECT *, close / lag(close) OVER so_far - 1 AS daily_return,
       CASE WHEN row_number() OVER so_far > 1 THEN close / first(close) OVER so_far END AS growth
FROM filled
WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date)
