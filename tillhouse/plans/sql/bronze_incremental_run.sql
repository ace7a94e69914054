WITH steps AS (
    SELECT feed, step, batch_no, sum(row_count)::BIGINT AS source_rows FROM delivered_keys GROUP BY ALL
), effects AS (
    SELECT feed, step,
           sum(row_count) FILTER (step = first_step) AS inserted,
           sum(first_rows) FILTER (step > first_step AND feed <> 'calendar') AS updated
    FROM accepted_keys
    GROUP BY ALL
)
SELECT feed, batch_no,
       CASE WHEN step = 0 THEN 'created' WHEN effects.step IS NULL THEN 'refused' ELSE 'merged' END AS outcome,
       source_rows, coalesce(inserted, 0)::BIGINT AS inserted_rows, coalesce(updated, 0)::BIGINT AS updated_rows,
       (sum(inserted) OVER (PARTITION BY feed ORDER BY step))::BIGINT AS table_rows
FROM steps LEFT JOIN effects USING (feed, step)
