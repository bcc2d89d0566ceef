WITH parsed AS (SELECT event_id, event_ts, TRY_CAST(payload AS JSON) AS body FROM bucket_events)
SELECT body ->> '$.data.file_name' AS file_name, event_id, event_ts, body ->> '$.event_type' AS event_type,
       body ->> '$.data.bucket_name' AS bucket_name, body ->> '$.data.file_size' AS file_size
FROM parsed
WHERE file_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY event_ts DESC NULLS LAST, event_id DESC) = 1
