SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS position, text
FROM documents
QUALIFY position < count(*) OVER () // 10
