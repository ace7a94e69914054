SELECT category_name,
       (row_number() OVER (PARTITION BY category_name ORDER BY net_sgd DESC, product_id))::INTEGER AS place,
       product_id, net_sgd, units
FROM (
    SELECT category_name, product_id, coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM transactions_denorm
    GROUP BY ALL
)
QUALIFY place <= 10
