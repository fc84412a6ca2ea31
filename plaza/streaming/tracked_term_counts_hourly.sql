-- Distinct posts per hour and tracked term.
WITH unique_posts AS (
    SELECT DISTINCT post_id, created_at, author_id, lang, text FROM posts
),
mentions AS (
    SELECT DISTINCT post_id, date_trunc('hour', created_at) AS window_start,
           unnest(list_intersect(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), (SELECT list(DISTINCT lower(term)) FROM tracked_terms))) AS term
    FROM unique_posts
    WHERE text IS NOT NULL
)
SELECT window_start, term, count(*) AS posts FROM mentions GROUP BY window_start, term
