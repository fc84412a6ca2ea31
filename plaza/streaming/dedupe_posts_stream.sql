-- Each post once.
SELECT DISTINCT post_id, created_at, author_id, lang, text FROM posts
