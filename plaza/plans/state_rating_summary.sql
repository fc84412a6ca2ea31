-- Businesses, reviews and mean stars per state.
WITH details AS (
    SELECT business_id, full_address, categories
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY business_id
            ORDER BY full_address ASC NULLS LAST, categories ASC NULLS LAST) AS rn
        FROM businesses)
    WHERE rn = 1
),
states AS (
    SELECT business_id,
           CASE WHEN contains(full_address, ', ')
                 AND regexp_full_match(left(string_split(full_address, ', ')[-1], 2), '[A-Za-z]{2}')
                THEN upper(left(string_split(full_address, ', ')[-1], 2)) END AS state
    FROM details
),
per_business AS (
    SELECT business_id, count(*) AS n, sum(stars) AS s
    FROM reviews WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5
    GROUP BY business_id
)
SELECT state, count(*) AS businesses, CAST(coalesce(sum(n), 0) AS BIGINT) AS reviews,
       sum(s) / sum(n) AS avg_stars
FROM states LEFT JOIN per_business USING (business_id)
WHERE state IS NOT NULL
GROUP BY state
