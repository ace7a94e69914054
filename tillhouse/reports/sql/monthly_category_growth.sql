WITH months AS (
    SELECT category_name, date_trunc('month', transaction_date)::DATE AS month_start,
           coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd
    FROM transactions_denorm
    GROUP BY ALL
)
SELECT this.*, this.net_sgd / nullif(sum(this.net_sgd) OVER (PARTITION BY this.month_start), 0) AS month_share,
       previous.net_sgd AS previous_sgd, (this.net_sgd - previous.net_sgd) / nullif(previous.net_sgd, 0) AS growth
FROM months AS this
LEFT JOIN months AS previous
       ON previous.category_name = this.category_name AND previous.month_start + INTERVAL 1 MONTH = this.month_start
