SELECT line.*, day.* EXCLUDE (date_id, date),
       sku, category_code, category_name, brand_code, brand_name, color, size, rating_count, country, state,
       hour(transaction_ts)::INTEGER AS hour_of_day,
       day.date_id IS NOT NULL AS has_date,
       product.product_id IS NOT NULL AS has_product,
       buyer.customer_id IS NOT NULL AS has_customer
FROM gold_fact_order_items AS line
LEFT JOIN gold_dim_date AS day ON day.date_id = line.date_id
LEFT JOIN gold_dim_products AS product ON product.product_id = line.product_id
LEFT JOIN gold_dim_customers AS buyer ON buyer.customer_id = line.customer_id
