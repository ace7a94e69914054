SELECT transaction_id, min(customer_id) AS customer_id, min(transaction_date) AS order_date, count(*) AS line_count,
       count(DISTINCT product_id) AS product_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd, count(*) - count(net_amount_sgd) AS unpriced_lines,
       max(coupon_flag) AS coupon_flag
FROM gold_fact_order_items
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
