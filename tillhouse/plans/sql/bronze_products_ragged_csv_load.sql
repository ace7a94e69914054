SELECT * EXCLUDE (line_no, line_text, fields) FROM parsed_product_lines
