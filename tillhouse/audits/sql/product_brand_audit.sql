WITH products AS (
    SELECT DISTINCT product_id, brand_code, category_code,
           EXISTS (SELECT 1 FROM silver_brands WHERE brand_code = product.brand_code) AS known,
           (SELECT count(*) FROM brand_category_pairs WHERE brand_code = product.brand_code) AS pair_count,
           EXISTS (SELECT 1 FROM brand_category_pairs
                   WHERE brand_code = product.brand_code AND category_code <> product.category_code) AS mismatched
    FROM silver_products AS product
)
SELECT product_id, brand_code, category_code, issue, pair_count
FROM (
    SELECT *, 'unknown_brand' AS issue FROM products WHERE NOT known
    UNION ALL SELECT *, 'brand_without_category' FROM products WHERE known AND pair_count = 0
    UNION ALL SELECT *, 'multiplied' FROM products WHERE pair_count > 1
    UNION ALL SELECT *, 'category_mismatch' FROM products WHERE mismatched
)
