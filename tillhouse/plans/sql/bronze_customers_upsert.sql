SELECT sent.* EXCLUDE (exported)
FROM (
    SELECT *, 0 AS batch_no, true AS exported FROM raw_customers
    UNION ALL SELECT *, false FROM customer_updates
) AS sent
JOIN surviving_keys USING (exported, batch_no)
WHERE feed = 'customers' AND key IS NOT DISTINCT FROM customer_id
