-- Businesses, reviews and mean stars per category.
WITH details AS (
    SELECT business_id, full_address, categories
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY business_id
            ORDER BY full_address ASC NULLS LAST, categories ASC NULLS LAST) AS rn
        FROM businesses)
    WHERE rn = 1
),
cats AS (
    SELECT DISTINCT business_id,
           unnest(string_split(regexp_replace(regexp_replace(categories, '^List\(', ''), '\)$', ''), ', ')) AS category
    FROM details
),
per_business AS (
    SELECT business_id, count(*) AS n, sum(stars) AS s
    FROM reviews WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5
    GROUP BY business_id
)
SELECT category, count(*) AS businesses, CAST(coalesce(sum(n), 0) AS BIGINT) AS reviews,
       sum(s) / sum(n) AS avg_stars
FROM cats LEFT JOIN per_business USING (business_id)
WHERE category <> ''
GROUP BY category
