WITH split AS (
    SELECT file_name, line_no, line_text,
           [nullif(CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM product_csv_lines
    WHERE regexp_matches(line_text, '[^\s\v]')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
), measured AS (
    SELECT *, [TRY_CAST(regexp_extract(field, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS FLOAT)
               FOR field IN fields[10:11]] AS sides
    FROM split
)
SELECT fields[1] AS product_id, fields[2] AS sku, fields[3] AS category_code, fields[4] AS brand_code,
       fields[5] AS color, fields[6] AS size, fields[7] AS material, fields[8] AS weight_grams,
       fields[9] AS length_cm,
       CASE WHEN isfinite(sides[1]) THEN sides[1] END AS width_cm,
       CASE WHEN isfinite(sides[2]) THEN sides[2] END AS height_cm,
       TRY_CAST(regexp_extract(fields[12], '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER) AS rating_count,
       file_name, line_no, line_text, fields
FROM measured
