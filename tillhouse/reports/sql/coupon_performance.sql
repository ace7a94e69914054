SELECT coupon_code, coupon_flag, count(*) AS line_count, count(DISTINCT transaction_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd,
       avg(discount_percent) AS avg_discount_percent,
       min(transaction_date) AS first_used, max(transaction_date) AS last_used
FROM gold_fact_order_items
GROUP BY ALL
