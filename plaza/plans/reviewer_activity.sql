-- Activity per reviewer.
SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses, avg(stars) AS avg_stars
FROM reviews WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5
GROUP BY user_id
