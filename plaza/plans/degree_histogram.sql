-- Line owners per number of two-way friendships.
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
tw_deg AS (
    SELECT user_id, count(*) AS c
    FROM (SELECT user_a AS user_id FROM two_way UNION ALL SELECT user_b FROM two_way)
    GROUP BY user_id
),
owners AS (SELECT DISTINCT user_id FROM friend_lists)
SELECT coalesce(t.c, 0) AS two_way, count(*) AS users
FROM owners o LEFT JOIN tw_deg t USING (user_id)
GROUP BY 1
