-- Mean stars per user over matching business rows (copies weigh).
SELECT r.user_id, avg(r.stars) AS avg_stars
FROM reviews r JOIN businesses b USING (business_id)
WHERE r.stars IS NOT NULL AND r.stars BETWEEN 1 AND 5 AND contains(b.full_address, 'Palo Alto')
GROUP BY r.user_id
