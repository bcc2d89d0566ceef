WITH records AS (
    SELECT bucket, object_name, string_split(unnest(regexp_split_to_array(try(decode(content)), '\r?\n')[2:]), ',') AS f
    FROM bucket_objects WHERE bucket IN ('panel', 'census') AND object_name LIKE '%.csv'
), typed AS (
    SELECT *, [IF(isfinite(TRY_CAST(each AS DOUBLE)), TRY_CAST(each AS DOUBLE), NULL) FOR each IN f] AS n FROM records
), panel AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS cfips, nullif(f[2], '') AS state, TRY_CAST(f[3] AS DATE) AS month_start,
           n[4] AS density
    FROM typed WHERE bucket = 'panel' AND len(f) = 4 AND cfips IS NOT NULL AND month_start IS NOT NULL
), census AS (
    SELECT TRY_CAST(regexp_extract(f[1], 'US(\d+)$', 1) AS BIGINT) AS county,
           unnest(IF(object_name LIKE '2021/%', [2021, 2022], [TRY_CAST(split_part(object_name, '/', 1) AS INT)]))
               AS census_year,
           (n[3] + n[5]) / nullif(n[2] + n[4], 0) AS pct_bachelors, n[6] / nullif(n[2] + n[4], 0) AS pct_graduate
    FROM typed WHERE bucket = 'census' AND len(f) = 6
), unambiguous AS (
    SELECT * FROM census QUALIFY count(*) OVER (PARTITION BY county, census_year) = 1
)
SELECT cfips, month_start, density, dense_rank() OVER (ORDER BY cfips) - 1 AS county_code,
       CASE WHEN state IS NOT NULL THEN dense_rank() OVER (ORDER BY state NULLS LAST) - 1 END AS state_code,
       (month_start - min(month_start) OVER ()) / nullif(max(month_start) OVER () - min(month_start) OVER (), 0)
           AS time_scaled,
       pct_bachelors, pct_graduate,
       CASE dense_rank() OVER (ORDER BY month_start DESC) WHEN 1 THEN 'test' WHEN 2 THEN 'validation' ELSE 'train' END
           AS split
FROM panel LEFT JOIN unambiguous ON county = cfips AND census_year = year(month_start)
