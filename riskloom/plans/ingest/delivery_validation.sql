SELECT delivery_id, source_file, used_fallback,
    CASE WHEN text IS NULL THEN 'unreadable' WHEN len(lacking) = 0 THEN 'ok'
        ELSE 'missing_columns' END AS status,
    if(text IS NULL, NULL, coalesce(lacking, ['A' || n FOR n IN range(1, 17)])) AS missing_columns,
    if(status = 'ok', all_lines, NULL) AS data_lines,
    if(status = 'ok', bad_lines, NULL) AS malformed_lines
FROM delivery_copies
LEFT JOIN (
    SELECT delivery_id, lacking, count(*) FILTER (is_data) AS all_lines,
        count(*) FILTER (len(fields) <> len(header)) AS bad_lines
    FROM delivery_lines
    GROUP BY ALL) USING (delivery_id)
