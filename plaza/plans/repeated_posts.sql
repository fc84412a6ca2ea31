-- Posts delivered more than once.
SELECT post_id, count(*) AS copies FROM posts GROUP BY post_id HAVING count(*) > 1
