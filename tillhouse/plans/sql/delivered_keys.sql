-- Each feed's raw keys with their rows per step: step 0 is the export, later ones the deliveries in order.
SELECT feed, dense_rank() OVER (PARTITION BY feed ORDER BY batch NULLS FIRST) - 1 AS step,
       coalesce(batch, 0) AS batch_no, key, count(*) AS row_count
FROM (
    SELECT 'brands' AS feed, NULL::INTEGER AS batch, brand_code AS key FROM raw_brands
    UNION ALL SELECT 'brands', batch_no, brand_code FROM brand_updates
    UNION ALL SELECT 'products', NULL, product_id FROM raw_products
    UNION ALL SELECT 'products', batch_no, product_id FROM product_updates
    UNION ALL SELECT 'customers', NULL, customer_id FROM raw_customers
    UNION ALL SELECT 'customers', batch_no, customer_id FROM customer_updates
    UNION ALL SELECT 'calendar', NULL, date FROM raw_calendar
    UNION ALL SELECT 'calendar', batch_no, date FROM calendar_updates
)
GROUP BY feed, batch, key
