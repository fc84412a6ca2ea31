-- Graph nodes without a profile and how many list them.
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
directed AS (SELECT * FROM listed WHERE user_id <> friend_id),
in_deg AS (SELECT friend_id AS user_id, count(*) AS c FROM directed GROUP BY friend_id)
SELECT n.user_id, coalesce(i.c, 0) AS listed_by
FROM nodes n LEFT JOIN in_deg i USING (user_id)
WHERE n.user_id NOT IN (SELECT user_id FROM profiles)
