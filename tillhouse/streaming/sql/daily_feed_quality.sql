SELECT raw.landed_on, count(*) AS row_count,
       count(*) FILTER (raw.order_id || raw.item_seq || customer_id || product_id IS NULL) AS missing_key_rows,
       count(*) FILTER (transaction_date IS NULL OR transaction_ts IS NULL) AS bad_time_rows,
       count(*) FILTER (raw.landed_on - transaction_date > 1) AS late_rows,
       count(*) - count(net_amount_sgd) AS unpriced_rows, 20 * unpriced_rows > row_count AS alert
FROM priced_order_rows
GROUP BY raw.landed_on
