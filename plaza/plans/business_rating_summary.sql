-- Rating statistics per business.
SELECT business_id, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
       avg(stars) AS avg_stars, min(stars) AS min_stars, max(stars) AS max_stars
FROM reviews WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5
GROUP BY business_id
