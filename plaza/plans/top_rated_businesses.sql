-- Ten best mean-rated businesses, then one detail row each.
WITH details AS (
    SELECT business_id, full_address, categories
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY business_id
            ORDER BY full_address ASC NULLS LAST, categories ASC NULLS LAST) AS rn
        FROM businesses)
    WHERE rn = 1
),
averages AS (
    SELECT business_id, avg(stars) AS avg_stars FROM reviews WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY business_id
),
best AS (SELECT * FROM averages ORDER BY avg_stars DESC, business_id LIMIT 10)
SELECT b.business_id, d.full_address, d.categories, b.avg_stars
FROM best b LEFT JOIN details d USING (business_id)
