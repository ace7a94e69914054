WITH days AS (
    SELECT day::DATE AS landed_on,
           (SELECT count(*) FROM raw_order_items WHERE landed_on = day) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items) WHERE landed_on = day) AS distinct_rows
    FROM (SELECT unnest(generate_series(min(landed_on), max(landed_on), INTERVAL 1 DAY)) AS day FROM raw_order_items)
), compared AS (
    SELECT *, 1 - distinct_rows / nullif(row_count, 0) AS repeated_share,
           (SELECT median(distinct_rows) FROM days WHERE this.landed_on - landed_on IN (7, 14, 21, 28)) AS usual_rows
    FROM days AS this
), norms AS (
    SELECT median(repeated_share) + 0.1 AS most_repeats,
           5 * greatest(median(abs(sqrt(distinct_rows) - sqrt(usual_rows))), 0.5) AS band
    FROM compared
)
SELECT compared.*,
       CASE WHEN row_count = 0 THEN 'missing' WHEN repeated_share > most_repeats THEN 'doubled'
            WHEN sqrt(distinct_rows) - sqrt(usual_rows) < -band THEN 'low'
            WHEN sqrt(distinct_rows) - sqrt(usual_rows) > band THEN 'high' ELSE 'usual' END AS status
FROM compared, norms
