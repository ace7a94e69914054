SELECT product_id, row_number() OVER best_first AS place, net_sgd,
       sum(net_sgd) OVER best_first / sum(net_sgd) OVER () AS cumulative_share,
       CASE WHEN 100 * (sum(net_sgd) OVER best_first - net_sgd) < 80 * sum(net_sgd) OVER () THEN 'A'
            WHEN 100 * (sum(net_sgd) OVER best_first - net_sgd) < 95 * sum(net_sgd) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum(net_amount_sgd)::BIGINT AS net_sgd FROM gold_fact_order_items GROUP BY ALL)
WHERE product_id IS NOT NULL AND net_sgd > 0
WINDOW best_first AS (ORDER BY net_sgd DESC, product_id)
