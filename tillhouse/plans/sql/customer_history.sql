SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version, phone, country_code, country, state,
       batch_no AS valid_from_batch, lead(batch_no) OVER in_order AS valid_to_batch,
       lead(batch_no) OVER in_order IS NULL AS is_current
FROM (
    SELECT *, [phone, country_code, country, state] AS contents
    FROM customer_deliveries
    QUALIFY contents IS DISTINCT FROM lag(contents) OVER (PARTITION BY customer_id ORDER BY batch_no)
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY batch_no)
