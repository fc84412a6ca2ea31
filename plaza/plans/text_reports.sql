-- Every line of the four text reports, for all friend pairs, k = 10 and 'Palo Alto'.
WITH tokens AS (SELECT user_id, unnest(string_split(friends, ',')) AS tok FROM friend_lists WHERE friends IS NOT NULL),
listed AS (
    SELECT DISTINCT user_id AS u, TRY_CAST(tok AS BIGINT) AS v FROM tokens
    WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
),
pairs AS (SELECT a.u AS a, a.v AS b FROM listed a JOIN listed b ON b.u = a.v AND b.v = a.u WHERE a.u < a.v),
mutual AS (
    SELECT p.a, p.b, count(y.v) AS n, coalesce(string_agg(y.v, ',' ORDER BY y.v), '') AS friends
    FROM pairs p LEFT JOIN listed x ON x.u = p.a LEFT JOIN listed y ON y.u = p.b AND y.v = x.v
    GROUP BY p.a, p.b
),
rated AS (SELECT * FROM reviews WHERE stars BETWEEN 1 AND 5),
best AS (SELECT business_id, avg(stars) AS mean FROM rated GROUP BY business_id ORDER BY mean DESC, business_id LIMIT 10),
details AS (
    SELECT business_id, min({'a': coalesce(full_address, ''), 'c': coalesce(categories, '')}) AS d FROM businesses GROUP BY business_id
)
SELECT 'mutual_friends' AS report, a || ',' || b || chr(9) || friends AS line FROM mutual
UNION ALL (SELECT 'top_pairs', a || ',' || b || chr(9) || n FROM mutual ORDER BY n DESC, a, b LIMIT 10)
UNION ALL SELECT 'top_businesses', business_id || chr(9) || coalesce(d.a || d.c, '') || ',' || mean FROM best LEFT JOIN details USING (business_id)
UNION ALL
SELECT 'place_ratings', user_id || chr(9) || stars
FROM rated WHERE business_id IN (SELECT business_id FROM businesses WHERE contains(lower(full_address), 'palo alto'))
