-- Labels after five synchronous rounds of label propagation over two-way friendships.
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
labels0 AS (SELECT DISTINCT user_id, user_id AS label FROM friend_lists),
labels1 AS (
    SELECT o.user_id, coalesce(best.label, o.label) AS label
    FROM labels0 o
    LEFT JOIN (
        SELECT user_id, arg_min(label, struct_pack(neg := -n, lab := label)) AS label
        FROM (SELECT x.user_id, p.label, count(*) AS n
              FROM nbrs x JOIN labels0 p ON p.user_id = x.friend_id
              GROUP BY x.user_id, p.label)
        GROUP BY user_id) best USING (user_id)
),
labels2 AS (
    SELECT o.user_id, coalesce(best.label, o.label) AS label
    FROM labels1 o
    LEFT JOIN (
        SELECT user_id, arg_min(label, struct_pack(neg := -n, lab := label)) AS label
        FROM (SELECT x.user_id, p.label, count(*) AS n
              FROM nbrs x JOIN labels1 p ON p.user_id = x.friend_id
              GROUP BY x.user_id, p.label)
        GROUP BY user_id) best USING (user_id)
),
labels3 AS (
    SELECT o.user_id, coalesce(best.label, o.label) AS label
    FROM labels2 o
    LEFT JOIN (
        SELECT user_id, arg_min(label, struct_pack(neg := -n, lab := label)) AS label
        FROM (SELECT x.user_id, p.label, count(*) AS n
              FROM nbrs x JOIN labels2 p ON p.user_id = x.friend_id
              GROUP BY x.user_id, p.label)
        GROUP BY user_id) best USING (user_id)
),
labels4 AS (
    SELECT o.user_id, coalesce(best.label, o.label) AS label
    FROM labels3 o
    LEFT JOIN (
        SELECT user_id, arg_min(label, struct_pack(neg := -n, lab := label)) AS label
        FROM (SELECT x.user_id, p.label, count(*) AS n
              FROM nbrs x JOIN labels3 p ON p.user_id = x.friend_id
              GROUP BY x.user_id, p.label)
        GROUP BY user_id) best USING (user_id)
),
labels5 AS (
    SELECT o.user_id, coalesce(best.label, o.label) AS label
    FROM labels4 o
    LEFT JOIN (
        SELECT user_id, arg_min(label, struct_pack(neg := -n, lab := label)) AS label
        FROM (SELECT x.user_id, p.label, count(*) AS n
              FROM nbrs x JOIN labels4 p ON p.user_id = x.friend_id
              GROUP BY x.user_id, p.label)
        GROUP BY user_id) best USING (user_id)
)
SELECT user_id, label AS community_id FROM labels5
