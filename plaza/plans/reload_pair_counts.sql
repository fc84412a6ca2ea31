-- Counting variant: one-way and self listings count the lister's list; ids in text order.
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
),
sizes AS (
    SELECT user_id, count(*) AS n FROM listed GROUP BY user_id
),
by_lister AS (
    SELECT l.user_id AS x, l.friend_id AS y, s.n AS c
    FROM listed l JOIN sizes s USING (user_id)
    WHERE l.user_id = l.friend_id
       OR NOT EXISTS (SELECT 1 FROM listed r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)
),
all_pairs AS (
    SELECT user_a AS x, user_b AS y, mutual_count AS c FROM two_way_counts
    UNION ALL
    SELECT x, y, c FROM by_lister
),
variant AS (
    SELECT CASE WHEN CAST(x AS VARCHAR) <= CAST(y AS VARCHAR) THEN x ELSE y END AS user_a,
           CASE WHEN CAST(x AS VARCHAR) <= CAST(y AS VARCHAR) THEN y ELSE x END AS user_b,
           c AS mutual_count
    FROM all_pairs
)
SELECT user_a, user_b, mutual_count FROM variant WHERE mutual_count > 0
