SELECT message_id, application_id, list('a' || field_no ORDER BY field_no) AS bad_fields,
    bool_or(field_no = 16) AS invalid_record
FROM message_values
WHERE NOT is_valid AND (text IS NOT NULL OR field_no = 16)
GROUP BY ALL
