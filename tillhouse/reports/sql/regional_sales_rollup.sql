SELECT (3 - grouping(country) - grouping(region) - grouping(state))::INTEGER AS depth, country, region, state,
       count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd
FROM gold_fact_order_items JOIN gold_dim_customers USING (customer_id)
GROUP BY ROLLUP (country, region, state)
