-- Common friends of every two-way pair, as an edge join.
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
hits AS (
    SELECT t.user_a, t.user_b, x.friend_id AS w
    FROM two_way t
    JOIN listed x ON x.user_id = t.user_a
    JOIN listed y ON y.user_id = t.user_b AND y.friend_id = x.friend_id
)
SELECT t.user_a, t.user_b,
       coalesce(list_sort(list(h.w) FILTER (WHERE h.w IS NOT NULL)), []::BIGINT[]) AS mutual_friends
FROM two_way t LEFT JOIN hits h USING (user_a, user_b)
GROUP BY t.user_a, t.user_b
