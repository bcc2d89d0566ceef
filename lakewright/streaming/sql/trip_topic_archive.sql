SELECT topic_partition, floor(msg_offset / 10000)::BIGINT * 10000 AS start_offset, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) AS records, sum(octet_length(msg_value))::BIGINT AS value_bytes
FROM trip_topic
WHERE msg_value IS NOT NULL
GROUP BY ALL
