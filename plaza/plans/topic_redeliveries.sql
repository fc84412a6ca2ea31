-- Records repeating the payload of the record just before them.
SELECT m.topic, m."partition", m."offset"
FROM topic_messages m
JOIN topic_messages p ON p.topic = m.topic AND p."partition" = m."partition" AND p."offset" = m."offset" - 1
WHERE m.value IS NOT NULL AND m.value = p.value
