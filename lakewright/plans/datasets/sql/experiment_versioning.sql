SELECT unnest(['v1', 'v2']) AS version_tag, doc_id,
       CASE (doc_id % 10 + 10) % 10 WHEN 0 THEN 'test' WHEN 1 THEN 'valid' ELSE 'train' END AS split, text,
       unnest([quality, toxic]) AS target, 5 AS epochs, unnest([0.01, 0.001])::DOUBLE AS lr, 50 AS batch_size
FROM documents JOIN labels USING (doc_id)
