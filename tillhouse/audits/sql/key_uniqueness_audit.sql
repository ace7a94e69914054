SELECT feed, key_columns, coalesce(sum(keys.row_count), 0)::BIGINT AS row_count,
       count(keys.row_count) AS distinct_keys,
       count(*) FILTER (keys.row_count > 1) AS duplicate_keys,
       coalesce(sum(keys.row_count) FILTER (keys.row_count > 1), 0)::BIGINT AS duplicate_rows,
       count(*) FILTER (keys.row_count > 1) = 0 AS is_unique
FROM (VALUES ('brands', 'brand_code'), ('category', 'category_code'), ('products', 'product_id'),
             ('customers', 'customer_id'), ('calendar', 'date'), ('order_items', 'order_id + item_seq')
     ) AS feeds (feed, key_columns)
LEFT JOIN feed_key_counts AS keys USING (feed)
GROUP BY feed, key_columns
