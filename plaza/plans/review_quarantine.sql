-- Review rows without a usable rating.
SELECT review_id, user_id, business_id, stars,
       CASE WHEN stars IS NULL THEN 'no_rating' ELSE 'rating_out_of_range' END AS reason
FROM reviews
WHERE stars IS NULL OR NOT (stars BETWEEN 1 AND 5)
