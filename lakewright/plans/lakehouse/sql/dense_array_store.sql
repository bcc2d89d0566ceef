SELECT vec_id, len(embedding[17:48])::INT AS cell_count, embedding[17:48] AS slice_values
FROM embeddings
WHERE len(embedding) > 16
