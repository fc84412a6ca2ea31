-- Friend lines of both tables without users 1 and 2.
WITH lines AS (
    SELECT 'friend_lists' AS source, user_id, friends FROM friend_lists
    UNION ALL SELECT 'friend_list_updates', user_id, friends FROM friend_list_updates
)
SELECT source, user_id,
       CASE WHEN friends IS NOT NULL THEN array_to_string(
           list_filter(string_split(friends, ','), lambda p: NOT regexp_full_match(p, '0*[12]')), ',') END AS friends
FROM lines WHERE user_id NOT IN (1, 2)
