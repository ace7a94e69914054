SELECT dimension, key_value, count(*) AS line_count, coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd
FROM (
    SELECT 'date' AS dimension, date_id::VARCHAR AS key_value, net_amount_sgd
    FROM gold_fact_order_items ANTI JOIN gold_dim_date USING (date_id)
    UNION ALL
    SELECT 'product', product_id, net_amount_sgd
    FROM gold_fact_order_items ANTI JOIN gold_dim_products USING (product_id)
    UNION ALL
    SELECT 'customer', customer_id, net_amount_sgd
    FROM gold_fact_order_items ANTI JOIN gold_dim_customers USING (customer_id)
)
GROUP BY ALL
