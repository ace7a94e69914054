SELECT month_start, count(*) AS fact_lines, count(*) FILTER (k = 0) AS dropped_lines,
       sum(greatest(k - 1, 0))::BIGINT AS extra_lines, sum(k)::BIGINT AS view_lines,
       sum(amount)::BIGINT AS fact_sgd, coalesce(sum(amount) FILTER (k = 0), 0)::BIGINT AS dropped_sgd,
       sum(greatest(k - 1, 0) * amount)::BIGINT AS extra_sgd, sum(k * amount)::BIGINT AS view_sgd
FROM (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, coalesce(net_amount_sgd, 0) AS amount,
           (SELECT count(*) FROM gold_dim_date WHERE date_id = line.date_id)
           * (SELECT count(*) FROM gold_dim_products WHERE product_id = line.product_id)
           * (SELECT count(*) FROM gold_dim_customers WHERE customer_id = line.customer_id) AS k
    FROM gold_fact_order_items AS line
)
GROUP BY month_start
