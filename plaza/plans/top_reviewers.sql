-- Ten reviewers with most rated rows.
SELECT user_id, count(*) AS reviews FROM reviews WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5
GROUP BY user_id ORDER BY reviews DESC, user_id LIMIT 10
