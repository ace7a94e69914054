SELECT feed, key_1, key_2, count(*) AS row_count
FROM (
    SELECT 'order_items' AS feed, order_id AS key_1, item_seq AS key_2 FROM raw_order_items
    UNION ALL SELECT 'brands', brand_code, NULL FROM raw_brands
    UNION ALL SELECT 'category', category_code, NULL FROM raw_category
    UNION ALL SELECT 'products', product_id, NULL FROM raw_products
    UNION ALL SELECT 'customers', customer_id, NULL FROM raw_customers
    UNION ALL SELECT 'calendar', date, NULL FROM raw_calendar
)
GROUP BY ALL
