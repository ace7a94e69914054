SELECT 'negative_rating' AS defect, product_id AS record_id, sku, rating_count
FROM raw_products
WHERE rating_count < 0
UNION ALL BY NAME
SELECT CASE WHEN customer_id IS NULL THEN 'missing_id' ELSE 'missing_phone' END AS defect,
       customer_id AS record_id, phone, country, state
FROM raw_customers
WHERE customer_id IS NULL OR phone IS NULL
