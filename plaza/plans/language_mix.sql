-- Distinct posts and share per language tag.
WITH unique_posts AS (
    SELECT DISTINCT post_id, created_at, author_id, lang, text FROM posts
)
SELECT lang, count(*) AS posts, count(*) / (SELECT count(*) FROM unique_posts) AS share
FROM unique_posts GROUP BY lang
