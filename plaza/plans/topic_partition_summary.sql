-- Record count, offset and time ranges, undecodable records per partition.
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE value IS NULL OR try(decode(value)) IS NULL) AS undecodable
FROM topic_messages
GROUP BY topic, "partition"
