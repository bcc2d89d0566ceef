WITH categories AS (
    SELECT p_type AS category, count(*) AS sale_count, count(TRY_CAST(l_extendedprice AS DECIMAL(15, 2))) AS priced,
           sum(TRY_CAST(l_extendedprice AS DECIMAL(15, 2))) AS revenue, (revenue * 100)::BIGINT AS cents
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey
    GROUP BY p_type
)
SELECT category, sale_count, revenue,
       format('{}${:,}.{:02d}', IF(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100) AS revenue_text,
       round(cents / nullif(priced, 0))::BIGINT * 0.01 AS avg_sale_value,
       round(1000 * cents::HUGEINT / nullif(sum(cents) OVER (), 0))::BIGINT * 0.1 AS revenue_pct
FROM categories
