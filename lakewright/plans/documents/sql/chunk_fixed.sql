SELECT doc_id, (skipped // 500)::INT AS chunk_no, substring(text, skipped + 1, 500) AS chunk_text
FROM (SELECT doc_id, text, unnest(range(0, length(text), 500)) AS skipped FROM documents)
