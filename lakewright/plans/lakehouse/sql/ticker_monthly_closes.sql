WITH texts AS (
    SELECT object_name[:-5] AS ticker, regexp_split_to_array(try(decode(content)), '\r?\n')[2:] AS lines
    FROM bucket_objects WHERE bucket = 'market' AND object_name LIKE '%.csv'
), records AS (
    SELECT ticker, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS f FROM texts
), month_ends AS (
    SELECT ticker, TRY_CAST(f[1] AS DATE) AS quoted_on, TRY_CAST(f[5] AS DOUBLE) AS close, month(quoted_on) AS m
    FROM records
    WHERE len(f) = 6 AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND quoted_on IS NOT NULL
      AND isfinite(close) AND close > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, last_day(quoted_on) ORDER BY quoted_on DESC, line_no DESC) = 1
)
SELECT ticker, year(quoted_on)::INT AS trade_year,
       max(close) FILTER (m = 1) AS jan_close, max(close) FILTER (m = 2) AS feb_close,
       max(close) FILTER (m = 3) AS mar_close, max(close) FILTER (m = 4) AS apr_close,
       max(close) FILTER (m = 5) AS may_close, max(close) FILTER (m = 6) AS jun_close,
       max(close) FILTER (m = 7) AS jul_close, max(close) FILTER (m = 8) AS aug_close,
       max(close) FILTER (m = 9) AS sep_close, max(close) FILTER (m = 10) AS oct_close,
       max(close) FILTER (m = 11) AS nov_close, max(close) FILTER (m = 12) AS dec_close
FROM month_ends
GROUP BY ALL
