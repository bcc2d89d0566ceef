WITH images AS (
    SELECT string_split(object_name, '/') AS segments, content,
           row_number() OVER (PARTITION BY segments[1] ORDER BY segments[3], object_name) - 1 AS place
    FROM bucket_objects
    WHERE bucket = 'digits' AND content IS NOT NULL
      AND regexp_full_match(object_name, '(train|test)/[0-9]{1,9}/[^/]*\.png')
)
SELECT segments[1] AS split, place // 10 AS shard_no, (place % 10)::INT AS position,
       segments[2] || '/' || segments[3] AS member_name, segments[2]::INT AS label,
       octet_length(content) AS size_bytes, sha256(content) AS content_sha256
FROM images
