SELECT unnest(['parquet', 'orc', 'jsonl', 'csv']) AS file_format, doc_id,
       CASE (doc_id % 10 + 10) % 10 WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split, text, lang
FROM documents
