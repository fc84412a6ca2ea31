-- The smallest (address, categories) row per business id.
WITH details AS (
    SELECT business_id, full_address, categories
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY business_id
            ORDER BY full_address ASC NULLS LAST, categories ASC NULLS LAST) AS rn
        FROM businesses)
    WHERE rn = 1
)
SELECT business_id, full_address, categories FROM details
