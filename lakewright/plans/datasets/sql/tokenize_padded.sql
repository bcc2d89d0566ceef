WITH texts AS (
    SELECT object_name, string_split(try(decode(content)), chr(10)) AS lines
    FROM bucket_objects WHERE bucket = 'reviews'
), numbered AS (
    SELECT object_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM texts
), records AS (
    SELECT object_name, line_no, split_part(object_name, '/', 1) AS split,
           regexp_extract_all(lower(TRY_CAST(line AS JSON) ->> '$.text'), '[^\p{Z}\t-\r\x{85}]+') AS words
    FROM numbered WHERE words IS NOT NULL
), tokens AS (
    SELECT object_name, line_no, split, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM records
), vocabulary AS (
    SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word) + 1)::INT AS id
    FROM tokens WHERE split = 'train' GROUP BY word
), encoded AS (
    SELECT object_name, line_no, list(coalesce(id, 1) ORDER BY place) AS ids
    FROM tokens LEFT JOIN vocabulary USING (word) WHERE place <= 512 GROUP BY ALL
), sized AS (
    SELECT object_name, line_no, split, ids, least(len(words), 512)::INT AS token_count,
           range(1, max(token_count) OVER (PARTITION BY split) + 1) AS places
    FROM records LEFT JOIN encoded USING (object_name, line_no)
)
SELECT object_name, line_no::INT AS line_no, split, token_count, [coalesce(ids[p], 0) FOR p IN places] AS input_ids,
       [(p <= token_count)::INT FOR p IN places] AS attention_mask
FROM sized
