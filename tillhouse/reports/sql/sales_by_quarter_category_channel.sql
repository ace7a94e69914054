SELECT quarter, category_name, channel, count(*) AS line_count, count(DISTINCT transaction_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd
FROM transactions_denorm
GROUP BY ALL
