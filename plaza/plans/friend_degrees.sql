-- Listed, listed-by and two-way counts per graph node.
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
nodes AS (
    SELECT user_id FROM friend_lists
    UNION
    SELECT friend_id FROM listed
),
directed AS (SELECT * FROM listed WHERE user_id <> friend_id),
out_deg AS (SELECT user_id, count(*) AS c FROM directed GROUP BY user_id),
in_deg AS (SELECT friend_id AS user_id, count(*) AS c FROM directed GROUP BY friend_id),
tw_deg AS (
    SELECT user_id, count(*) AS c
    FROM (SELECT user_a AS user_id FROM two_way UNION ALL SELECT user_b FROM two_way)
    GROUP BY user_id
)
SELECT n.user_id, coalesce(o.c, 0) AS listed, coalesce(i.c, 0) AS listed_by, coalesce(t.c, 0) AS two_way
FROM nodes n
LEFT JOIN out_deg o USING (user_id)
LEFT JOIN in_deg i USING (user_id)
LEFT JOIN tw_deg t USING (user_id)
