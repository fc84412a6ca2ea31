-- As the weighted version, after identical business rows are removed.
SELECT r.user_id, avg(r.stars) AS avg_stars
FROM reviews r
JOIN (SELECT DISTINCT business_id, full_address, categories FROM businesses) b USING (business_id)
WHERE r.stars IS NOT NULL AND r.stars BETWEEN 1 AND 5 AND contains(b.full_address, 'Palo Alto')
GROUP BY r.user_id
