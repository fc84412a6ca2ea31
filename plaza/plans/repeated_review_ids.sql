-- Review ids on more than one row.
WITH variants AS (
    SELECT review_id, user_id, business_id, stars, count(*) AS n
    FROM reviews GROUP BY review_id, user_id, business_id, stars
)
SELECT review_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS variants
FROM variants GROUP BY review_id HAVING sum(n) > 1
