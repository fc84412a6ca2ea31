-- Breadth-first hops in two-way friendships from user 1.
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
    FROM listed a JOIN listed b ON b.user_id = a.friend_id AND b.friend_id = a.user_id
    WHERE a.user_id < a.friend_id
),
nbrs AS (SELECT user_a AS user_id, user_b AS friend_id FROM two_way UNION ALL SELECT user_b, user_a FROM two_way),
hops AS (
    SELECT * FROM (
    WITH RECURSIVE walk(user_id, hops) USING KEY (user_id) AS (
        SELECT CAST(1 AS BIGINT), CAST(0 AS BIGINT)
        UNION
        SELECT n.friend_id, min(w.hops) + 1
        FROM walk w JOIN nbrs n ON n.user_id = w.user_id
        WHERE n.friend_id NOT IN (SELECT user_id FROM recurring.walk)
        GROUP BY n.friend_id
    )
    SELECT * FROM walk)
)
SELECT user_id, hops FROM hops
