-- Smallest id of each node's component, any listing being a link.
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
nodes AS (SELECT user_id FROM friend_lists UNION SELECT friend_id FROM listed),
links AS (
    SELECT user_id, friend_id FROM listed WHERE user_id <> friend_id
    UNION
    SELECT friend_id, user_id FROM listed WHERE user_id <> friend_id
),
components AS (
    SELECT * FROM (
    WITH RECURSIVE comp(user_id, component_id) USING KEY (user_id) AS (
        SELECT user_id, user_id FROM nodes
        UNION
        SELECT l.user_id, min(c.component_id)
        FROM comp c
        JOIN links l ON l.friend_id = c.user_id
        JOIN recurring.comp r ON r.user_id = l.user_id
        GROUP BY l.user_id, r.component_id
        HAVING min(c.component_id) < r.component_id
    )
    SELECT * FROM comp)
)
SELECT user_id, component_id FROM components
