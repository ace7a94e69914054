SELECT DISTINCT transaction_id AS basket, product_id AS item
FROM gold_fact_order_items
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
