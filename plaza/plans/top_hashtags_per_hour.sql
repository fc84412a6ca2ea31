-- Ten hashtags used by most posts per hour.
WITH unique_posts AS (
    SELECT DISTINCT post_id, created_at, author_id, lang, text FROM posts
),
tags AS (
    SELECT DISTINCT post_id, date_trunc('hour', created_at) AS window_start,
           unnest(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1)) AS hashtag
    FROM unique_posts
),
counts AS (SELECT window_start, hashtag, count(*) AS posts FROM tags GROUP BY window_start, hashtag)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, hashtag) AS rank,
       hashtag, posts
FROM counts
QUALIFY rank <= 10
