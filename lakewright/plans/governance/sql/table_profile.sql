WITH cells AS (
    SELECT 'channel_sales' AS table_name, * FROM (
        UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), body: COLUMNS(*)::VARCHAR} AS '\0' FROM channel_sales) ON COLUMNS(*))
    UNION ALL SELECT 'shoppers', * FROM (
        UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), body: COLUMNS(*)::VARCHAR} AS '\0' FROM shoppers) ON COLUMNS(*))
    UNION ALL SELECT 'lineitem', * FROM (
        UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), body: COLUMNS(*)::VARCHAR} AS '\0' FROM lineitem) ON COLUMNS(*))
), numbers AS (
    SELECT table_name, name AS column_name, value.body AS body,
           CASE WHEN value.kind IN ('BIGINT', 'INTEGER', 'DOUBLE') AND isfinite(TRY_CAST(value.body AS DOUBLE))
                THEN TRY_CAST(value.body AS DOUBLE) END AS measured
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(body) AS null_count, min(measured) AS min_value,
       max(measured) AS max_value, avg(measured) AS mean_value, stddev_samp(measured) AS stddev_value
FROM numbers
GROUP BY ALL
