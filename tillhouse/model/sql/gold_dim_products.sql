SELECT product_id, sku, product.category_code, coalesce(category_name, 'Not Available') AS category_name,
       brand_code, coalesce(brand_name, 'Not Available') AS brand_name,
       product.* EXCLUDE (product_id, sku, category_code, brand_code)
FROM silver_products AS product LEFT JOIN brand_category_pairs USING (brand_code)
