WITH lines AS (
    SELECT dt, (min(raw.landed_on) OVER line - dt)::INTEGER AS delay, count(*) OVER line AS sent
    FROM cleaned_order_rows
    WINDOW line AS (PARTITION BY raw.order_id, raw.item_seq)
    QUALIFY version_place = 1 AND dt IS NOT NULL
)
SELECT dt, count(*) AS line_count, count(*) FILTER (delay > 1) AS late_lines, max(delay) AS max_delay_days,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS days_to_99_percent,
       sum(sent - 1)::BIGINT AS resent_rows
FROM lines
GROUP BY dt
