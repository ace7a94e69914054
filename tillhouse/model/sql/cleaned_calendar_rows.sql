-- Every raw calendar row next to its cleaned values.
SELECT raw,
       CASE WHEN regexp_full_match(date, '\d{2}-\d{2}-\d{4}') AND date NOT LIKE '%0000'
            THEN try_strptime(date, '%d-%m-%Y')::DATE END AS date,
       year,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(day_name, ' ')], ' ') AS day_name,
       coalesce('Q' || quarter || '-' || year, '') AS quarter,
       coalesce('Week' || abs(week_of_year::BIGINT) || '-' || year, '') AS week
FROM raw_calendar AS raw
