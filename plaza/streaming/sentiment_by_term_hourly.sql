-- Sentiment counts of mentioning posts per hour and tracked term.
WITH unique_posts AS (
    SELECT DISTINCT post_id, created_at, author_id, lang, text FROM posts
),
mentions AS (
    SELECT DISTINCT post_id, date_trunc('hour', created_at) AS window_start,
           unnest(list_intersect(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), (SELECT list(DISTINCT lower(term)) FROM tracked_terms))) AS term
    FROM unique_posts
    WHERE text IS NOT NULL
),
texted AS (SELECT * FROM unique_posts WHERE text IS NOT NULL),
scored_toks AS (
    SELECT post_id, regexp_extract_all(replace(lower(text), 'n''t', ' not'), '[\p{L}\p{N}_]+') AS t
    FROM texted
),
scored_flat AS (
    SELECT post_id, t, unnest(t) AS tok, unnest(generate_series(1, len(t))) AS i
    FROM scored_toks
),
scored_sums AS (
    SELECT post_id,
           sum(CASE WHEN i > 1 AND t[i - 1] IN ('not', 'no', 'never') THEN -weight ELSE weight END) AS s,
           count(*) AS n
    FROM scored_flat JOIN lexicon ON tok = word
    GROUP BY post_id
),
scored AS (
    SELECT x.*, CASE WHEN m.n IS NULL THEN 0.0::DOUBLE
                     ELSE CAST(m.s AS DOUBLE) / (100.0::DOUBLE * m.n) END AS polarity
    FROM texted x LEFT JOIN scored_sums m USING (post_id)
)
SELECT m.window_start, m.term,
       count(*) FILTER (WHERE s.polarity > 0) AS positive,
       count(*) FILTER (WHERE s.polarity < 0) AS negative,
       count(*) FILTER (WHERE s.polarity = 0) AS neutral
FROM mentions m JOIN scored s USING (post_id)
GROUP BY m.window_start, m.term
