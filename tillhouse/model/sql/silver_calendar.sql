SELECT date, year, day_name, quarter, week
FROM cleaned_calendar_rows
QUALIFY row_number() OVER (PARTITION BY date ORDER BY raw.year, raw.day_name, raw.quarter, raw.week_of_year) = 1
