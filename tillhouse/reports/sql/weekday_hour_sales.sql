SELECT *, net_sgd / nullif(sum(net_sgd) OVER (PARTITION BY day_name), 0) AS day_share
FROM (
    SELECT day_name, hour_of_day, is_weekend, count(*) AS line_count, count(DISTINCT transaction_id) AS order_count,
           coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd
    FROM transactions_denorm
    GROUP BY ALL
)
