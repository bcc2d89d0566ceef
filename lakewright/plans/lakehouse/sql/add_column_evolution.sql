WITH evolved AS (
    SELECT l_returnflag, l_linestatus,
           CASE WHEN l_linestatus IS DISTINCT FROM 'F' AND isfinite(100 * l_discount) THEN 100 * l_discount END AS pct
    FROM lineitem
)
SELECT l_returnflag, l_linestatus, count(*) AS row_count, count(*) - count(pct) AS null_discounts,
       avg(pct) AS avg_discount_pct
FROM evolved
GROUP BY ALL
