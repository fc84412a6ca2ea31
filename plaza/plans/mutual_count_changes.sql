-- Difference of two full counts: friend_lists alone, and with friend_list_updates.
WITH lines AS (
    SELECT user_id, friends, false AS late FROM friend_lists
    UNION ALL
    SELECT user_id, friends, true FROM friend_list_updates
),
tokens AS (
    SELECT user_id, late, unnest(string_split(friends, ',')) AS tok FROM lines WHERE friends IS NOT NULL
),
listed AS (
    SELECT user_id, TRY_CAST(tok AS BIGINT) AS friend_id, bool_and(late) AS late
    FROM tokens
    WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT a.user_id AS user_a, a.friend_id AS user_b, a.late OR b.late AS late
    FROM listed a
    JOIN listed b ON b.user_id = a.friend_id AND b.friend_id = a.user_id
    WHERE a.user_id < a.friend_id
),
counted AS (
    SELECT p.user_a, p.user_b, p.late,
           count(y.user_id) AS new_count,
           count(y.user_id) FILTER (WHERE NOT x.late AND NOT y.late) AS old_count
    FROM pairs p
    LEFT JOIN listed x ON x.user_id = p.user_a
    LEFT JOIN listed y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
    GROUP BY ALL
)
SELECT user_a, user_b, CASE WHEN NOT late THEN old_count END AS old_count, new_count
FROM counted
WHERE late OR new_count <> old_count
