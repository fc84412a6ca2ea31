-- Counts joined to every business row, distinct, then the top ten.
WITH counts AS (
    SELECT business_id, count(*) AS review_count FROM reviews WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY business_id
),
joined AS (
    SELECT DISTINCT b.business_id, b.full_address, b.categories, c.review_count
    FROM counts c JOIN businesses b USING (business_id)
)
SELECT * FROM joined
ORDER BY review_count DESC, business_id, full_address ASC NULLS LAST, categories ASC NULLS LAST
LIMIT 10
