-- Business rows with address and categories present.
SELECT business_id, full_address, categories FROM businesses
WHERE full_address IS NOT NULL AND categories IS NOT NULL
