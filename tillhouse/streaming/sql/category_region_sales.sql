SELECT transaction_date, category_name, region, count(*) AS line_count,
       coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd
FROM gold_fact_order_items JOIN gold_dim_products USING (product_id) JOIN gold_dim_customers USING (customer_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
