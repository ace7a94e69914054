SELECT 'rates' AS lookup, upper(trim(unit_price_currency, ' ')) AS currency,
       NULL::VARCHAR AS country, NULL::VARCHAR AS state, count(*) AS row_count
FROM fact_in_inr
WHERE inr_rate IS NULL
GROUP BY currency
UNION ALL
SELECT 'regions', NULL, country, state, count(*) FROM gold_dim_customers WHERE region = 'Other' GROUP BY country, state
