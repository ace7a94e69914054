WITH lines AS (
    SELECT customer_id, transaction_date, net_amount_sgd,
           date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM gold_fact_order_items
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
