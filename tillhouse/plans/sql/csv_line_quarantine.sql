SELECT file_name, line_no, line_text, len(fields)::INTEGER AS field_count,
       CASE WHEN field_count < 12 THEN 'too_few_fields'
            WHEN field_count > 12 THEN 'too_many_fields'
            WHEN fields[10] IS NOT NULL AND width_cm IS NULL OR fields[11] IS NOT NULL AND height_cm IS NULL
                 OR fields[12] IS NOT NULL AND rating_count IS NULL THEN 'bad_number'
            WHEN product_id IS NULL THEN 'missing_key' END AS reason
FROM parsed_product_lines
WHERE reason IS NOT NULL
