-- Listings that are not returned.
WITH tokens AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS tok
    FROM friend_lists
    WHERE friends IS NOT NULL
),
listed AS (
    SELECT DISTINCT user_id, TRY_CAST(tok AS BIGINT) AS friend_id
    FROM tokens
    WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
)
SELECT l.user_id, l.friend_id
FROM listed l
WHERE l.user_id <> l.friend_id
  AND NOT EXISTS (SELECT 1 FROM listed r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)
