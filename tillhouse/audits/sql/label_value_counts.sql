SELECT column_name, stage, label, count(*) AS row_count
FROM (
    SELECT 'brands.category_code' AS column_name, 'raw' AS stage, category_code AS label FROM raw_brands
    UNION ALL SELECT 'brands.category_code', 'silver', category_code FROM silver_brands
    UNION ALL SELECT 'products.material', 'raw', material FROM raw_products
    UNION ALL SELECT 'products.material', 'silver', material FROM silver_products
    UNION ALL SELECT 'order_items.channel', 'raw', channel FROM raw_order_items
    UNION ALL SELECT 'order_items.channel', 'silver', channel FROM silver_order_items
    UNION ALL SELECT 'order_items.coupon_code', 'raw', coupon_code FROM raw_order_items
    UNION ALL SELECT 'order_items.coupon_code', 'silver', coupon_code FROM silver_order_items
)
GROUP BY ALL
