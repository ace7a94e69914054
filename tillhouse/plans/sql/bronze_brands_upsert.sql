SELECT sent.* EXCLUDE (exported)
FROM (
    SELECT *, 0 AS batch_no, true AS exported FROM raw_brands
    UNION ALL SELECT *, false FROM brand_updates
) AS sent
JOIN surviving_keys USING (exported, batch_no)
WHERE feed = 'brands' AND key IS NOT DISTINCT FROM brand_code
