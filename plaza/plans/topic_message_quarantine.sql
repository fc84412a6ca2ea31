-- Topic records whose payload is null or not valid UTF-8.
SELECT "partition", "offset", value,
       CASE WHEN value IS NULL THEN 'null' ELSE 'invalid_utf8' END AS reason
FROM topic_messages
WHERE value IS NULL OR try(decode(value)) IS NULL
