SELECT sent.* EXCLUDE (exported)
FROM (
    SELECT *, 0 AS batch_no, true AS exported FROM raw_products
    UNION ALL SELECT *, false FROM product_updates
) AS sent
JOIN surviving_keys USING (exported, batch_no)
WHERE feed = 'products' AND key IS NOT DISTINCT FROM product_id
