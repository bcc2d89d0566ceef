WITH parsed AS (
    SELECT object_name, TRY_CAST(try(decode(content)) AS JSON) AS body
    FROM bucket_objects WHERE bucket = 'cards' AND object_name LIKE '%.json'
), lists AS (
    SELECT object_name, IF(json_type(body) = 'OBJECT', [body], json_extract(body, '$[*]')) AS entries FROM parsed
), transactions AS (
    SELECT object_name, generate_subscripts(entries, 1) - 1 AS place, unnest(entries) AS entry FROM lists
)
SELECT object_name, place::INT AS position, TRY_CAST(entry ->> 'transaction_id' AS BIGINT) AS transaction_id,
       TRY_CAST(entry ->> 'amount' AS DOUBLE) AS amount, entry ->> 'currency' AS currency,
       entry ->> 'timestamp' AS txn_time, right(entry ->> 'credit_card_number', 4) AS cc_last_four_digits,
       len(json_keys(entry))::INT AS field_count
FROM transactions
