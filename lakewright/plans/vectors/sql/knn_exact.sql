WITH cells AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
    FROM embeddings WHERE len(embedding) = 64 AND len([each FOR each IN embedding IF isfinite(each)]) = 64
), queries AS (
    SELECT label AS query_label, place, avg(x) AS mean FROM cells WHERE label IS NOT NULL GROUP BY ALL
), distances AS (
    SELECT query_label, vec_id, label AS hit_label, sum((x - mean) * (x - mean)) AS distance
    FROM cells JOIN queries USING (place) GROUP BY ALL
)
SELECT query_label, (row_number() OVER (PARTITION BY query_label ORDER BY distance, vec_id))::INT AS hit_rank,
       vec_id, hit_label, distance
FROM distances
QUALIFY hit_rank <= 5
