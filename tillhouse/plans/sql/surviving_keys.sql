-- One row per final table row that a delivered row gives, identified by feed, origin and key.
SELECT feed, step = 0 AS exported, batch_no, key, unnest(range(CASE WHEN step = first_step THEN 1 ELSE first_rows END))
FROM accepted_keys
WHERE step = CASE WHEN feed = 'calendar' THEN first_step ELSE last_step END
