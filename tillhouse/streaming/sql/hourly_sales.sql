SELECT date_trunc('hour', transaction_ts) AS hour_start, channel, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd
FROM (
    SELECT DISTINCT transaction_ts, channel, quantity, net_amount_sgd, struct_update(raw, landed_on := NULL)
    FROM priced_order_rows
)
WHERE transaction_ts IS NOT NULL
GROUP BY ALL
