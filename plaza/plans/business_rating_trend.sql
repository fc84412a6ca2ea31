-- Each business's ratings of a day beside those of all days before.
WITH rated AS (SELECT DISTINCT * FROM reviews WHERE stars BETWEEN 1 AND 5),
times AS (SELECT review_id, min(reviewed_at) AS first_seen FROM review_times WHERE reviewed_at IS NOT NULL GROUP BY review_id),
dated AS (SELECT business_id, CAST(first_seen AT TIME ZONE 'UTC' AS DATE) AS day, stars FROM rated JOIN times USING (review_id)),
days AS (SELECT DISTINCT business_id, day FROM dated)
SELECT d.business_id, d.day,
       count(*) FILTER (WHERE x.day = d.day) AS reviews, avg(x.stars) FILTER (WHERE x.day = d.day) AS avg_stars,
       count(*) FILTER (WHERE x.day < d.day) AS earlier_reviews, avg(x.stars) FILTER (WHERE x.day < d.day) AS earlier_avg_stars
FROM days d JOIN dated x ON x.business_id = d.business_id AND x.day <= d.day
GROUP BY d.business_id, d.day
