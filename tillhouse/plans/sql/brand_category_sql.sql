SELECT *, (SELECT count(*) FROM silver_products WHERE brand_code = pair.brand_code) AS product_count
FROM brand_category_pairs AS pair
