SELECT 'a' || field_no AS field,
    count(message_id) FILTER (is_valid) AS valid_values,
    count(message_id) FILTER (text IS NULL) AS missing_values,
    count(text) FILTER (NOT is_valid) AS bad_values
FROM range(1, 17) AS fields(field_no)
LEFT JOIN message_values USING (field_no)
GROUP BY field_no
