WITH snapshots AS (
    SELECT 'brands' AS feed, brand_code AS key_value, NULL::INTEGER AS batch_no,
           [brand_name, category_code] AS contents FROM raw_brands
    UNION ALL SELECT 'brands', brand_code, batch_no, [brand_name, category_code] FROM bronze_brands_upsert
    UNION ALL SELECT 'customers', customer_id, NULL, [phone, country_code, country, state] FROM raw_customers
    UNION ALL SELECT 'customers', customer_id, batch_no, [phone, country_code, country, state]
              FROM bronze_customers_upsert
    UNION ALL SELECT 'products', product_id, batch_no,
                     [sku, category_code, brand_code, color, size, material, weight_grams, length_cm,
                      (width_cm + 0)::VARCHAR, (height_cm + 0)::VARCHAR, rating_count::VARCHAR]
              FROM (SELECT * FROM raw_products UNION ALL BY NAME SELECT * FROM bronze_products_upsert)
), keys AS (
    SELECT feed, key_value, count(*) - count(batch_no) AS rows_before, count(batch_no) AS rows_after,
           max(batch_no) AS last_batch,
           list_sort(list(DISTINCT contents) FILTER (batch_no IS NULL)) AS old_rows,
           list_sort(list(DISTINCT contents) FILTER (batch_no IS NOT NULL)) AS new_rows
    FROM snapshots
    WHERE key_value IS NOT NULL
    GROUP BY ALL
)
SELECT feed, key_value,
       CASE WHEN rows_after = 0 THEN 'removed' WHEN rows_before = 0 THEN 'inserted'
            WHEN last_batch = 0 THEN 'untouched' WHEN old_rows IS NOT DISTINCT FROM new_rows THEN 'restamped'
            ELSE 'changed' END AS status,
       rows_before, rows_after
FROM keys
