SELECT country, state, customer_id, phone, country_code, coalesce(region, 'Other') AS region
FROM silver_customers LEFT JOIN sales_regions USING (country, state)
