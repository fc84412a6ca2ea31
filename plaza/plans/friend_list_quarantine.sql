-- Malformed adjacency lines with the reason.
SELECT user_id, friends,
       CASE WHEN friends IS NULL THEN 'no_list' ELSE 'bad_token' END AS reason
FROM friend_lists
WHERE friends IS NULL
   OR len(list_filter(string_split(friends, ','),
          lambda t: t <> '' AND (NOT regexp_full_match(t, '[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL))) > 0
