WITH parsed AS (
    SELECT event_id, event_ts, TRY_CAST(payload AS JSON) AS body, json_extract(body, '$.Records[*]') AS entries
    FROM bucket_events
), records AS (
    SELECT event_id, event_ts, generate_subscripts(entries, 1) - 1 AS place, unnest(entries) AS entry FROM parsed
), logged AS (
    SELECT event_id, event_ts, place::INT AS record_no, entry ->> '$.eventName' AS event_name,
           entry ->> '$.s3.bucket.name' AS bucket, entry ->> '$.s3.object.key' AS object_name,
           entry ->> '$.s3.object.size' AS size_bytes
    FROM records
    UNION ALL
    SELECT event_id, event_ts, 0, body ->> '$.event_type', body ->> '$.data.bucket_name', body ->> '$.data.file_name',
           body ->> '$.data.file_size'
    FROM parsed
    WHERE json_type(body, '$.data') = 'OBJECT' AND json_type(body, '$.Records') IS DISTINCT FROM 'ARRAY'
)
SELECT * REPLACE (IF(regexp_full_match(size_bytes, ' *[+-]?\d+ *'), TRY_CAST(size_bytes AS BIGINT), NULL) AS size_bytes)
FROM logged
