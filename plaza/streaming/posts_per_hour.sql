-- Distinct posts and authors per hour of creation.
SELECT date_trunc('hour', created_at) AS window_start, count(DISTINCT post_id) AS posts,
       count(DISTINCT author_id) AS authors
FROM posts GROUP BY 1
