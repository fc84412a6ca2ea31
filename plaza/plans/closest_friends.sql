-- Three two-way friends sharing most two-way friends, per user.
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
nbrs AS (
    SELECT user_a AS user_id, user_b AS friend_id FROM two_way
    UNION ALL
    SELECT user_b, user_a FROM two_way
),
hits AS (
    SELECT t.user_a, t.user_b, count(*) AS c
    FROM two_way t
    JOIN nbrs x ON x.user_id = t.user_a
    JOIN nbrs y ON y.user_id = t.user_b AND y.friend_id = x.friend_id
    GROUP BY t.user_a, t.user_b
),
counts AS (
    SELECT t.user_a, t.user_b, coalesce(h.c, 0) AS mutual_count
    FROM two_way t LEFT JOIN hits h USING (user_a, user_b)
),
both_views AS (
    SELECT user_a AS user_id, user_b AS friend_id, mutual_count FROM counts
    UNION ALL
    SELECT user_b, user_a, mutual_count FROM counts
)
SELECT user_id, friend_id, mutual_count,
       row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, friend_id) AS rank
FROM both_views
QUALIFY rank <= 3
