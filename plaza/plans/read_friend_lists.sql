-- Clean adjacency: sorted distinct valid ids per user with a non-null line.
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
owners AS (SELECT DISTINCT user_id FROM friend_lists WHERE friends IS NOT NULL)
SELECT o.user_id,
       coalesce(list_sort(list(l.friend_id) FILTER (WHERE l.friend_id IS NOT NULL)), []::BIGINT[]) AS friends
FROM owners o LEFT JOIN listed l USING (user_id)
GROUP BY o.user_id
