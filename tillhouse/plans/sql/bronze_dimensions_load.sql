SELECT feed, nullif(COLUMNS('^(brand_|category_|product_id|sku|color|size|material|weight_|length_)'), ''),
       width_cm, height_cm, rating_count,
       nullif(COLUMNS('^(customer_id|phone|country|state|date)'), ''),
       year, nullif(day_name, '') AS day_name, quarter, week_of_year
FROM (
    SELECT 'brands' AS feed, * FROM raw_brands
    UNION ALL BY NAME SELECT 'category' AS feed, * FROM raw_category
    UNION ALL BY NAME SELECT 'products' AS feed, * FROM raw_products
    UNION ALL BY NAME SELECT 'customers' AS feed, * FROM raw_customers
    UNION ALL BY NAME SELECT 'calendar' AS feed, * FROM raw_calendar
)
