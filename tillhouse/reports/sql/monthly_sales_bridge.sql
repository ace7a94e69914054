WITH months AS (
    SELECT product_id, date_trunc('month', transaction_date)::DATE AS month_start,
           sum(quantity) AS units, sum(net_amount_sgd) AS sales, sales / units AS price
    FROM gold_fact_order_items
    WHERE quantity > 0 AND product_id IS NOT NULL AND transaction_date IS NOT NULL AND net_amount_sgd IS NOT NULL
    GROUP BY product_id, month_start
), reached AS (
    SELECT product_id, month_start FROM months
    UNION
    SELECT product_id, (month_start + INTERVAL 1 MONTH)::DATE FROM months
    WHERE month_start < (SELECT max(month_start) FROM months)
)
SELECT reached.month_start,
       coalesce(sum(previous.sales), 0)::BIGINT AS previous_sgd,
       coalesce(sum((this.price - previous.price) * this.units), 0) AS price_sgd,
       coalesce(sum((this.units - previous.units) * previous.price), 0) AS volume_sgd,
       coalesce(sum(this.sales) FILTER (previous.sales IS NULL), 0)::BIGINT AS gained_sgd,
       coalesce(sum(previous.sales) FILTER (this.sales IS NULL), 0)::BIGINT AS lost_sgd,
       coalesce(sum(this.sales), 0)::BIGINT AS sold_sgd
FROM reached
LEFT JOIN months AS this ON this.product_id = reached.product_id AND this.month_start = reached.month_start
LEFT JOIN months AS previous
       ON previous.product_id = reached.product_id AND previous.month_start + INTERVAL 1 MONTH = reached.month_start
GROUP BY reached.month_start
