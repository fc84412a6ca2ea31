-- Business rows with a missing field.
SELECT business_id, full_address, categories,
       CASE WHEN full_address IS NULL THEN 'no_address' ELSE 'no_categories' END AS reason
FROM businesses
WHERE full_address IS NULL OR categories IS NULL
