SELECT delivery_id, line_no, source_file, line,
    len(fields)::INT AS found_fields, len(header)::INT AS expected_fields
FROM delivery_lines
WHERE len(lacking) = 0 AND len(fields) <> len(header)
