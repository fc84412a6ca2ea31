-- Rated reviews of businesses in Palo Alto, any case.
SELECT user_id, stars FROM reviews
WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5
  AND business_id IN (SELECT business_id FROM businesses WHERE contains(lower(full_address), lower('Palo Alto')))
