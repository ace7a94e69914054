-- The delivered keys of the steps that are not refused. A step is refused if it repeats a key of an
-- accepted earlier one. first_step and first_rows tell when, and how often, a key entered the table.
WITH RECURSIVE clashes AS (
    SELECT steps.feed, steps.step,
           coalesce(list(DISTINCT earlier.step) FILTER (earlier.step IS NOT NULL), []) AS with_steps
    FROM delivered_keys AS steps
    LEFT JOIN delivered_keys AS earlier
           ON earlier.feed = steps.feed AND earlier.step < steps.step
          AND earlier.key = CASE WHEN steps.row_count > 1 AND steps.feed <> 'calendar' THEN steps.key END
    GROUP BY ALL
), progress AS (
    SELECT feed, step, [step] AS accepted FROM clashes WHERE step = 0
    UNION ALL
    SELECT clashes.feed, clashes.step,
           CASE WHEN list_has_any(accepted, with_steps) THEN accepted ELSE list_append(accepted, clashes.step) END
    FROM progress JOIN clashes ON clashes.feed = progress.feed AND clashes.step = progress.step + 1
)
SELECT keys.*,
       min(step) OVER same_key AS first_step, max(step) OVER same_key AS last_step,
       arg_min(row_count, step) OVER same_key AS first_rows
FROM delivered_keys AS keys JOIN progress USING (feed, step)
WHERE list_contains(accepted, step)
WINDOW same_key AS (PARTITION BY feed, key, CASE WHEN key IS NULL THEN step END)
