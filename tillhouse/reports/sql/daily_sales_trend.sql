SELECT *,
       sum(net_sgd) OVER (ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_7d_sgd,
       (sum(net_sgd) OVER (PARTITION BY date_trunc('month', transaction_date) ORDER BY transaction_date))::BIGINT
           AS month_to_date_sgd,
       (sum(net_sgd) OVER (ORDER BY transaction_date))::BIGINT AS running_sgd
FROM (
    SELECT transaction_date, count(DISTINCT transaction_id) AS order_count,
           coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd
    FROM gold_fact_order_items
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
