SELECT *, net_sgd / order_count AS avg_order_sgd, (max(last_date) OVER () - last_date)::INTEGER AS recency_days
FROM (
    SELECT customer_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
           count(DISTINCT transaction_id) AS order_count, coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd
    FROM gold_fact_order_items
    WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
