WITH placed AS (
    SELECT customer_history.*, coalesce(sales_regions.region, 'Other') AS region
    FROM customer_history LEFT JOIN sales_regions USING (country, state)
), lines AS (
    SELECT *, (transaction_date >= '2024-12-16')::INTEGER + (transaction_date >= '2025-03-03')::INTEGER
              + (transaction_date >= '2025-05-19')::INTEGER + (transaction_date >= '2025-09-01')::INTEGER AS batch
    FROM gold_fact_order_items
)
SELECT transaction_id, seq_no, transaction_date, lines.customer_id, net_amount_sgd,
       valid.version, valid.country, valid.state, valid.region, latest.region AS current_region
FROM lines
LEFT JOIN placed AS valid ON valid.customer_id = lines.customer_id
      AND batch >= valid.valid_from_batch AND batch < coalesce(valid.valid_to_batch, 5)
LEFT JOIN placed AS latest ON latest.customer_id = lines.customer_id AND latest.is_current
