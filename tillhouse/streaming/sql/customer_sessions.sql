WITH orders_placed AS (
    SELECT customer_id, order_id, order_ts,
           order_ts > lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) + INTERVAL 30 MINUTES AS opens
    FROM cleaned_order_rows
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS session_end,
       count(DISTINCT order_id) AS order_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY order_ts) AS number FROM orders_placed)
GROUP BY customer_id, number
