SELECT object_name, octet_length(content) AS size_bytes, sha256(content) AS content_sha256
FROM bucket_objects
WHERE bucket = 'corpus' AND content IS NOT NULL
