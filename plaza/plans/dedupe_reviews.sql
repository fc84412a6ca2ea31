-- Distinct whole review rows.
SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews
