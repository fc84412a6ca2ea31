-- Ten best non-friends by shared two-way friends, near and popular ones apart.
WITH tokens AS (SELECT user_id, unnest(string_split(friends, ',')) AS tok FROM friend_lists WHERE friends IS NOT NULL),
listed AS (
    SELECT DISTINCT user_id AS u, TRY_CAST(tok AS BIGINT) AS v FROM tokens
    WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
),
friend AS (SELECT a.u, a.v FROM listed a JOIN listed b ON b.u = a.v AND b.v = a.u WHERE a.u <> a.v),
degree AS (SELECT u, count(*) AS n FROM friend GROUP BY u),
shared AS (
    SELECT a.u AS user_id, b.u AS candidate_id, count(*) AS mutual_count,
           CASE WHEN min(n) < 50 THEN 'near' ELSE 'popular' END AS reach
    FROM friend a JOIN friend b ON b.v = a.v AND b.u <> a.u JOIN degree d ON d.u = a.v
    GROUP BY a.u, b.u
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, reach ORDER BY mutual_count DESC, candidate_id) AS rank
    FROM shared s
    WHERE NOT EXISTS (FROM listed l WHERE l.u = s.user_id AND l.v = s.candidate_id)
      AND NOT EXISTS (FROM listed l WHERE l.u = s.candidate_id AND l.v = s.user_id)
)
SELECT user_id, reach, rank, candidate_id, mutual_count FROM ranked WHERE rank <= 10
