WITH records AS (
    SELECT object_name[:-5] AS run_name, TRY_CAST(metadata AS JSON) AS about,
           string_split(unnest(regexp_split_to_array(try(decode(content)), '\r?\n')[2:]), ',') AS f
    FROM bucket_objects WHERE bucket = 'runs' AND object_name LIKE '%.csv'
), typed AS (
    SELECT *, [IF(isfinite(TRY_CAST(each AS DOUBLE)), TRY_CAST(each AS DOUBLE), NULL) FOR each IN f] AS n
    FROM records WHERE len(f) = 6 AND regexp_full_match(f[1], ' *[+-]?\d+ *')
)
SELECT run_name, n[1]::INT AS epoch, count(*) AS batches, sum(n[3])::BIGINT AS samples, avg(n[4]) AS mean_loss,
       sum(n[5]) AS compute_s, sum(n[6]) - sum(n[5]) AS io_s, about ->> 'lr' AS lr, about ->> 'batch_size' AS batch_size
FROM typed
GROUP BY ALL
