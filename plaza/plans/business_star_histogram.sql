-- Rated rows per business and star value.
SELECT business_id, stars, count(*) AS reviews FROM reviews WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5
GROUP BY business_id, stars
