-- Words over-represented in negative posts about each tracked term.
WITH terms AS (SELECT DISTINCT lower(term) AS term FROM tracked_terms),
texts AS (
    SELECT post_id, regexp_extract_all(replace(lower(min(text)), 'n''t', ' not'), '[\p{L}\p{N}_]+') AS t
    FROM posts WHERE text IS NOT NULL GROUP BY post_id
),
flat AS (SELECT post_id, t, unnest(t) AS word, unnest(generate_series(1, len(t))) AS i FROM texts),
sums AS (
    SELECT post_id, sum(CASE WHEN i > 1 AND t[i - 1] IN ('not', 'no', 'never') THEN -weight ELSE weight END) AS s
    FROM flat JOIN lexicon USING (word) GROUP BY post_id
),
held AS (SELECT DISTINCT post_id, word FROM flat),
mentions AS (
    SELECT post_id, term, coalesce(s, 0) < 0 AS negative
    FROM held JOIN terms ON word = term LEFT JOIN sums USING (post_id)
),
sizes AS (
    SELECT term, count(*) FILTER (WHERE negative) AS neg, count(*) FILTER (WHERE NOT negative) AS oth FROM mentions GROUP BY term
),
counts AS (
    SELECT term, word, count(*) FILTER (WHERE negative) AS n, count(*) FILTER (WHERE NOT negative) AS m
    FROM mentions JOIN held USING (post_id)
    WHERE word NOT IN (SELECT word FROM lexicon) AND word NOT IN (SELECT term FROM terms)
    GROUP BY term, word
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY term ORDER BY n * greatest(oth, 1) - m * neg DESC, word) AS rank
    FROM counts JOIN sizes USING (term) WHERE n * greatest(oth, 1) > m * neg
)
SELECT term, rank, word, n AS negative_posts, m AS other_posts,
       (n * greatest(oth, 1) - m * neg)::DOUBLE / neg / greatest(oth, 1) AS excess
FROM ranked WHERE rank <= 10
