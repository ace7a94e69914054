-- Each customer's smallest row in each batch, the export being batch 0.
SELECT *
FROM (SELECT *, 0 AS batch_no FROM raw_customers UNION ALL SELECT * FROM customer_updates)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, batch_no ORDER BY phone, country_code, country, state) = 1
