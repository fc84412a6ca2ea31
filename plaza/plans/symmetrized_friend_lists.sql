-- Every node with the ids it lists or is listed by.
WITH tokens AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS tok
    FROM friend_lists
    WHERE friends IS NOT NULL
),
listed AS (
    SELECT DISTINCT user_id, TRY_CAST(tok AS BIGINT) AS friend_id
    FROM tokens
    WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
),
nodes AS (
    SELECT user_id FROM friend_lists
    UNION
    SELECT friend_id FROM listed
),
links AS (
    SELECT user_id, friend_id FROM listed WHERE user_id <> friend_id
    UNION
    SELECT friend_id, user_id FROM listed WHERE user_id <> friend_id
)
SELECT n.user_id,
       coalesce(list_sort(list(l.friend_id) FILTER (WHERE l.friend_id IS NOT NULL)), []::BIGINT[]) AS friends
FROM nodes n LEFT JOIN links l USING (user_id)
GROUP BY n.user_id
