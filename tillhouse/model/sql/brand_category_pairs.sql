SELECT brand_code, brand_name, category_code, category_name
FROM silver_brands JOIN silver_category USING (category_code)
