WITH books AS (
    SELECT object_name, TRY_CAST(metadata AS JSON) AS about,
           [piece FOR piece IN string_split(try(decode(content)), chr(10) || chr(10))
            IF regexp_matches(piece, '[^\p{Z}\t-\r\x{85}]')] AS pieces
    FROM bucket_objects WHERE bucket = 'corpus' AND object_name LIKE '%.txt'
), numbered AS (
    SELECT object_name, about, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS chunk_text FROM books
)
SELECT object_name, place::INT AS paragraph_no, printf('%s_%06d.txt', object_name[:-5], place) AS chunk_name,
       about ->> 'author' AS author, about ->> 'title' AS title, chunk_text
FROM numbered
