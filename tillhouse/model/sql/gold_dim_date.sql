SELECT (year(date) * 10000 + month(date) * 100 + day(date))::INTEGER AS date_id, date, year,
       monthname(date) AS month_name, day_name,
       coalesce(day_name IN ('Saturday', 'Sunday'), false)::INTEGER AS is_weekend, quarter, week
FROM silver_calendar
