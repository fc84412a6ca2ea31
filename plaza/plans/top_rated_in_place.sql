-- Best mean-rated businesses in Palo Alto with at least one rated row.
WITH ids AS (
    SELECT DISTINCT business_id FROM businesses
    WHERE contains(lower(full_address), lower('Palo Alto'))
)
SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars
FROM reviews WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5 AND business_id IN (SELECT business_id FROM ids)
GROUP BY business_id
HAVING count(*) >= 1
ORDER BY avg_stars DESC, reviews DESC, business_id
LIMIT 10
