-- Business ids whose rows disagree.
WITH variants AS (
    SELECT business_id, full_address, categories, count(*) AS n
    FROM businesses GROUP BY business_id, full_address, categories
)
SELECT business_id, count(*) AS variants, CAST(sum(n) AS BIGINT) AS copies
FROM variants GROUP BY business_id HAVING count(*) > 1
