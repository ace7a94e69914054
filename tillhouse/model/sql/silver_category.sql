SELECT upper(raw.category_code) AS category_code, min(category_name) AS category_name
FROM raw_category AS raw
GROUP BY raw.category_code
