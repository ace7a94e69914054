SELECT product_id, sku, upper(category_code) AS category_code, upper(brand_code) AS brand_code, color, size,
       CASE material WHEN 'Coton' THEN 'Cotton' WHEN 'Alumium' THEN 'Aluminum' WHEN 'Ruber' THEN 'Rubber'
            ELSE material END AS material,
       TRY_CAST(regexp_extract(replace(weight_grams, 'g', ''), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
           AS weight_grams,
       CASE WHEN isfinite(parsed_length) THEN parsed_length END AS length_cm,
       width_cm, height_cm,
       coalesce(TRY_CAST(abs(rating_count::BIGINT) AS INTEGER), 0) AS rating_count
FROM (
    SELECT *, TRY_CAST(regexp_extract(replace(length_cm, ',', '.'),
                  '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS FLOAT) AS parsed_length
    FROM raw_products
)
