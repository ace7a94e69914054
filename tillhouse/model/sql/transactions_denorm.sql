SELECT * EXCLUDE (has_date, has_product, has_customer)
FROM transactions_keep_orphans
WHERE has_date AND has_product AND has_customer
