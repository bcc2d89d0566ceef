SELECT bucket, object_name, coalesce(retain_until, last_modified + INTERVAL 15 DAY) AS locked_until,
       CASE WHEN legal_hold THEN 'legal_hold' WHEN locked_until >= TIMESTAMP '2025-01-01' THEN 'retained'
            ELSE 'deletable' END AS status,
       status = 'deletable' AS deletable
FROM bucket_objects
