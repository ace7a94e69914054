SELECT customer_id, coalesce(phone, 'Not Available') AS phone, country_code, country, state
FROM raw_customers
WHERE customer_id IS NOT NULL
