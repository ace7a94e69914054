WITH sent AS (
    SELECT 'brands' AS feed, brand_code AS key, batch_no, [brand_name, category_code] AS contents
    FROM (SELECT * FROM raw_brands UNION ALL BY NAME SELECT * FROM brand_updates)
    UNION ALL
    SELECT 'customers', customer_id, batch_no, [phone, country_code, country, state]
    FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_updates)
    UNION ALL
    SELECT 'products', product_id, batch_no,
           [sku, category_code, brand_code, color, size, material, weight_grams, length_cm,
            (width_cm + 0)::VARCHAR, (height_cm + 0)::VARCHAR, rating_count::VARCHAR]
    FROM (SELECT * FROM raw_products UNION ALL BY NAME SELECT * FROM product_updates)
), stored AS (
    SELECT feed, key, contents FROM sent WHERE batch_no IS NULL
), delivery AS (
    SELECT feed, key, contents FROM sent QUALIFY batch_no = min(batch_no) OVER (PARTITION BY feed)
), applied AS (
    SELECT * FROM delivery WHERE feed IN (SELECT feed FROM accepted_keys WHERE step = 1)
), merged AS (
    SELECT feed, key, coalesce(applied.contents, stored.contents) AS contents
    FROM stored FULL JOIN applied USING (feed, key)
), tallies AS (
    SELECT feed, count(*) FILTER (side = 'overwrite') AS overwritten, count(*) FILTER (side = 'merge') AS kept
    FROM (SELECT *, 'overwrite' AS side FROM delivery UNION ALL SELECT *, 'merge' FROM merged)
    GROUP BY feed, key, contents
)
SELECT feed, sum(overwritten)::BIGINT AS overwrite_rows, sum(kept)::BIGINT AS merge_rows,
       sum(greatest(overwritten - kept, 0))::BIGINT AS only_in_overwrite,
       sum(greatest(kept - overwritten, 0))::BIGINT AS only_in_merge
FROM tallies
GROUP BY feed
