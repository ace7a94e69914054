SELECT sent.* EXCLUDE (exported)
FROM (
    SELECT *, 0 AS batch_no, true AS exported FROM raw_calendar
    UNION ALL SELECT *, false FROM calendar_updates
) AS sent
JOIN surviving_keys USING (exported, batch_no)
WHERE feed = 'calendar' AND key IS NOT DISTINCT FROM date
