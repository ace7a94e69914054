WITH labels AS (
    SELECT date, 'wrong_year' AS issue, year::VARCHAR AS found, year(date)::VARCHAR AS expected FROM silver_calendar
    UNION ALL SELECT date, 'wrong_day_name', day_name, dayname(date) FROM silver_calendar
    UNION ALL SELECT date, 'wrong_quarter', quarter, 'Q' || quarter(date) || '-' || year(date) FROM silver_calendar
    UNION ALL SELECT date, 'wrong_week', week, 'Week' || week(date) || '-' || year(date) FROM silver_calendar
), findings AS (
    SELECT * FROM labels WHERE found IS DISTINCT FROM expected
    UNION ALL
    SELECT DISTINCT dt, 'missing_day', NULL, NULL FROM silver_order_items ANTI JOIN silver_calendar ON dt = date
)
SELECT *, (SELECT count(*) FROM silver_order_items WHERE dt = date) AS line_count
FROM findings
WHERE date IS NOT NULL
