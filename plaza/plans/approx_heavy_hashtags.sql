-- Hashtags holding at least one percent of hashtag use (exact counts).
WITH unique_posts AS (
    SELECT DISTINCT post_id, created_at, author_id, lang, text FROM posts
),
tags AS (
    SELECT DISTINCT post_id, date_trunc('hour', created_at) AS window_start,
           unnest(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1)) AS hashtag
    FROM unique_posts
),
counts AS (SELECT hashtag, count(DISTINCT post_id) AS est_posts FROM tags GROUP BY hashtag)
SELECT hashtag, est_posts FROM counts
WHERE est_posts >= 0.01 * (SELECT sum(est_posts) FROM counts)
