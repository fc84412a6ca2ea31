WITH lines AS (
    SELECT user_id, friends FROM friend_lists UNION ALL SELECT user_id, friends FROM friend_list_updates),
listed AS (
    SELECT DISTINCT user_id, TRY_CAST(tok AS BIGINT) AS friend_id
    FROM (SELECT user_id, unnest(string_split(friends, ',')) AS tok FROM lines)
    WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL),
circles AS (
    SELECT a.user_id, list_sort(list(a.friend_id)) AS circle
    FROM listed a JOIN listed b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
    WHERE a.user_id <> a.friend_id GROUP BY a.user_id)
SELECT min(user_id) AS first_user_id, count(*) AS users, CAST(len(circle) AS BIGINT) AS friends
FROM circles GROUP BY circle HAVING count(*) > 1
