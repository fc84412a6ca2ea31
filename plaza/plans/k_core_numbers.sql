-- Core number of every line owner in the two-way friendship graph.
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
cores AS (
    SELECT * FROM (
    WITH RECURSIVE est(user_id, core) USING KEY (user_id) AS (
        SELECT user_id, count(*) FROM nbrs GROUP BY user_id
        UNION
        SELECT user_id, h FROM (
            SELECT v.user_id, max(least(v.k, v.i)) AS h, any_value(v.own) AS own
            FROM (
                SELECT a.user_id, least(f.core, o.core) AS k, o.core AS own,
                       row_number() OVER (PARTITION BY a.user_id ORDER BY least(f.core, o.core) DESC) AS i
                FROM (SELECT DISTINCT n.user_id FROM est c JOIN nbrs n ON n.friend_id = c.user_id) a
                JOIN nbrs e ON e.user_id = a.user_id
                JOIN recurring.est f ON f.user_id = e.friend_id
                JOIN recurring.est o ON o.user_id = a.user_id
            ) v
            GROUP BY v.user_id
        ) WHERE h < own
    )
    SELECT * FROM est)
)
SELECT o.user_id, CAST(coalesce(c.core, 0) AS BIGINT) AS core
FROM (SELECT DISTINCT user_id FROM friend_lists) o LEFT JOIN cores c USING (user_id)
