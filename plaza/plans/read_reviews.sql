-- Review rows with a usable rating.
SELECT review_id, user_id, business_id, stars FROM reviews WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5
