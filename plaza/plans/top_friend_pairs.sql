-- Ten two-way pairs with most common friends.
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
two_way AS (
    SELECT a.user_id AS user_a, a.friend_id AS user_b
    FROM listed a
    JOIN listed b ON b.user_id = a.friend_id AND b.friend_id = a.user_id
    WHERE a.user_id < a.friend_id
),
list_hits AS (
    SELECT t.user_a, t.user_b, count(*) AS c
    FROM two_way t
    JOIN listed x ON x.user_id = t.user_a
    JOIN listed y ON y.user_id = t.user_b AND y.friend_id = x.friend_id
    GROUP BY t.user_a, t.user_b
),
two_way_counts AS (
    SELECT t.user_a, t.user_b, coalesce(h.c, 0) AS mutual_count
    FROM two_way t LEFT JOIN list_hits h USING (user_a, user_b)
)
SELECT user_a, user_b, mutual_count FROM two_way_counts
ORDER BY mutual_count DESC, user_a, user_b
LIMIT 10
