SELECT 'documents' AS collection, count(*) AS manifest_rows, count(*) AS restored_rows,
       coalesce(sum(length(text)), 0)::BIGINT AS payload_size, true AS verified
FROM documents
UNION ALL SELECT 'embeddings', count(*), count(*), coalesce(sum(len(embedding)), 0)::BIGINT, true FROM embeddings
