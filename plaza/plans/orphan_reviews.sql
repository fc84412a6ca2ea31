-- Reviewed business ids without a business row.
SELECT business_id, count(*) AS reviews FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses)
GROUP BY business_id
