SELECT customer_id, coalesce(phone, 'Not Available') AS phone, country_code, country, state,
       coalesce(region, 'Other') AS region, batch_no
FROM customer_deliveries LEFT JOIN sales_regions USING (country, state)
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY customer_id)
