SELECT category_name, brand_code, brand_name,
       sum(greatest(quantity::BIGINT, 0))::BIGINT AS units_sold,
       sum(greatest(-quantity::BIGINT, 0))::BIGINT AS units_returned,
       units_returned / nullif(units_sold, 0) AS return_rate,
       coalesce(-sum(net_amount_sgd) FILTER (quantity < 0), 0)::BIGINT AS refunded_sgd
FROM transactions_denorm
GROUP BY category_name, brand_code, brand_name
