WITH sales AS (
    SELECT product_id, transaction_date FROM gold_fact_order_items WHERE quantity > 0 AND transaction_date IS NOT NULL
)
SELECT product_id, max(transaction_date) AS last_sold,
       ((SELECT max(transaction_date) FROM sales) - max(transaction_date))::INTEGER AS idle_days,
       count(transaction_date) AS sale_count
FROM (SELECT DISTINCT product_id FROM silver_products WHERE product_id IS NOT NULL)
LEFT JOIN sales USING (product_id)
GROUP BY product_id
HAVING sale_count = 0 OR idle_days >= 90
