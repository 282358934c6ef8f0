WITH gaps AS (
    SELECT application_id, string_agg(field, ',' ORDER BY field[2:]::INT) AS names
    FROM (
        SELECT application_id, field FROM number_values WHERE value IS NULL
        UNION ALL
        SELECT application_id, field FROM category_values WHERE category IS NULL)
    GROUP BY application_id)
SELECT coalesce(names, '') AS missing_pattern, row_missing_fields AS missing_fields,
    count(*) AS records,
    count(*) FILTER (target = 1) AS approved_rows, count(*) FILTER (target = 0) AS rejected_rows,
    count(*) / sum(count(*)) OVER () AS share
FROM application_facts
LEFT JOIN gaps USING (application_id)
GROUP BY names, row_missing_fields
