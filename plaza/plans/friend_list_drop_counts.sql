-- Lines without a list, lines with a malformed token, malformed tokens.
WITH bad AS (
    SELECT friends,
           len(list_filter(string_split(friends, ','),
               lambda t: t <> '' AND (NOT regexp_full_match(t, '[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL))) AS n
    FROM friend_lists
)
SELECT count(*) FILTER (WHERE friends IS NULL) AS lines_without_list,
       count(*) FILTER (WHERE n > 0) AS lines_with_bad_tokens,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS bad_tokens
FROM bad
